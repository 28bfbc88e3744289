"""Turn conversations into training examples, one per assistant reply.

Every assistant turn becomes an example of its own: all turns before it are context, and
only that reply is trainable. The examples of one conversation are prefixes of each other,
so their size grows with the square of its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    """``text`` without control strings: a backslash before every backslash and inside every ``<|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def reply_examples(turns: DataFrame, trainable: str = "assistant") -> DataFrame:
    """One row per reply of ``trainable``, from rows (conv_id, turn, role, text).

    Columns: conv_id; example (from 0 within the conversation); text, all turns up to and including
    the reply in the template; loss_start and loss_end, the trainable characters of ``text`` (end
    exclusive).

    Turns after the last reply, and conversations without any, form a last example that has no
    trainable characters (loss_start and loss_end null). Null roles and texts are empty, and line
    breaks in a role are spaces. Turns with the same number are ordered by role, then text;
    repeated rows stay. Null conv_ids form one conversation. An empty table gives no examples.
    Other columns are left out.
    """
    role = F.translate(F.coalesce(F.col("role"), F.lit("")), "\r\n", "  ")
    rows = turns.select("conv_id", "turn", role.alias("role"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("t"))
    part = lambda t: F.concat(F.lit(START), escaped(t["role"]), F.lit("\n"), escaped(t["text"]), F.lit(END))
    # An example ends with each reply, and with the last turn.
    ends = F.transform("t", lambda t, i: F.when((t["role"] == trainable) | (i == F.size("t") - 1), i + 1))
    talks = talks.select(
        "conv_id",
        F.transform("t", part).alias("parts"),
        F.transform("t", lambda t: F.when(t["role"] == trainable, F.length(escaped(t["text"])))).alias("chars"),
        F.filter(ends, lambda end: end.isNotNull()).alias("ends"),
    )
    # Each row joins its own text, so that no row ever holds all examples of a conversation.
    examples = talks.select("conv_id", "parts", "chars", F.posexplode("ends").alias("example", "end")).select(
        "conv_id",
        F.col("example").cast("long").alias("example"),
        F.array_join(F.slice("parts", 1, F.col("end")), "").alias("text"),
        F.element_at("chars", F.col("end")).alias("chars"),
    )
    loss_end = F.when(F.col("chars").isNotNull(), F.length("text") - len(END))
    return examples.select(
        "conv_id", "example", "text", (loss_end - F.col("chars")).cast("long").alias("loss_start"), loss_end.cast("long").alias("loss_end")
    )


def read_back(examples: DataFrame) -> DataFrame:
    """What each conversation's examples say: counts and digests of its turns and trainable texts.

    The last example holds all turns; every example gives its trainable text and its length.
    """
    trained = F.when(
        F.col("loss_end").isNotNull(),
        unescaped(F.substr("text", (F.col("loss_start") + 1).cast("int"), (F.col("loss_end") - F.col("loss_start")).cast("int"))),
    )
    read = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"),
        F.sort_array(F.collect_list(F.struct("example", F.coalesce(trained, F.lit("")).alias("trained")))).alias("e"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    marked = F.slice(F.split("whole", r"<\|im_start\|>"), 2, 1 << 30)
    turns = F.transform(marked, lambda part: F.concat(unescaped(F.substring_index(part, END, 1)), F.lit("\n")))
    trained_text = F.array_join("e.trained", "")
    return read.select(
        "conv_id",
        F.size(marked).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, "").cast("binary"), 256).alias("turns_sha256"),
        F.length(trained_text).cast("long").alias("loss_chars"),
        F.sha2(trained_text.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("e").alias("n_examples"),
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation, what its training examples hold when they are read back."""
    return read_back(reply_examples(turns))

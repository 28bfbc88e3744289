from __future__ import annotations

import random
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from songlab.llm.common import words
from songlab.llm.line_dedup import drop_templates, parsed_lines

SCHEMA = "doc_id long, text string, n_lines string"


def test_notices_that_differ_in_one_field_are_dropped(spark):
    rows = [
        (i, f"own line number{chr(97 + i)} of text {chr(97 + i) * 4} with words\n\nThis page was written by {chr(97 + i)}name and printed in the year {1990 + i} for you", None)
        for i in range(12)
    ]
    rows += [(100 + i, "copied line that is the same in every copy of it", None) for i in range(12)]
    for r in drop_templates(spark.createDataFrame(rows, SCHEMA)).collect():
        text = rows[r.doc_id if r.doc_id < 100 else r.doc_id - 88][1]
        assert r.text == (text.rsplit("\n", 1)[0] if r.doc_id < 100 else text)
        assert (r.n_lines, r.n_dropped) == ((3, 1) if r.doc_id < 100 else (1, 0))


def test_names_may_vary_in_several_places(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefgh", k=8))
    # Some names are frequent themselves, and some have two words.
    names, cities = ["Anna"] * 12 + [word() for _ in range(18)], [word() for _ in range(18)] + ["Paris"] * 12
    written = [f"This page was written by {a} for readers in {b} and is free to share" for a, b in zip(names, cities)]
    both = [f"All of these pictures were taken by {word()} {word()} on a long journey" for _ in range(12)]
    short = [f"posted here by {word()}" for _ in range(12)]
    rows = [(i, f"{word()} {word()}\n{line}", None) for i, line in enumerate(written + both + short)]
    for r in drop_templates(spark.createDataFrame(rows, SCHEMA)).collect():
        assert r.text == rows[r.doc_id][1].split("\n")[0]


def test_lines_that_only_begin_alike_stay(spark):
    rows = [(i, "the end of the " + " ".join(chr(97 + i) * (k + 2) for k in range(10)), None) for i in range(20)]
    assert all(r.n_dropped == 0 for r in drop_templates(spark.createDataFrame(rows, SCHEMA)).collect())


def test_numbers_and_short_code_stay(spark):
    rng = random.Random(2)
    rows = []
    for i in range(15):
        numbers = "\n".join(" ".join(str(rng.randint(1, 999) / rng.choice((1, 1000))) for _ in range(1 + k % 4)) for k in range(8))
        rows.append((i, f"{numbers}\nReturns:\n    }}\n    else:\n        for i in range(n):\n| --- | --- | --- |\n* * * * *", None))
    assert all((r.n_dropped, r.text) == (0, rows[r.doc_id][1]) for r in drop_templates(spark.createDataFrame(rows, SCHEMA)).collect())


def dropped_lines(texts: list[str], least: int) -> set[tuple[int, int]]:
    """The template rule applied to every line in turn."""
    lines = {}
    for i, text in enumerate(texts):
        for k, line in enumerate(text.split("\n")):
            tokens = ["*" if re.search(r"\d", t) else t for t in line.lower().split()]
            if tokens:
                lines[i, k] = tokens
    leaf = lambda t: (len(t), *t[:3])
    wide = Counter(x for x in {(leaf(t), i) for (i, _), t in lines.items()} for x in [x[0]])
    lines = {at: t for at, t in lines.items() if wide[leaf(t)] >= least}
    count = Counter((leaf(t), j, w) for t in lines.values() for j, w in enumerate(t))
    templates = {}
    for at, t in lines.items():
        places = [(leaf(t), j, w) for j, w in enumerate(t) if w != "*"]
        needed = -(-3 * len(places) // 4)
        bound = max(sorted((count[p] for p in places), reverse=True)[needed - 1], least) if places else 0
        fixed = tuple(p for p in places if count[p] >= bound)
        if places and len(fixed) >= needed and sum(w.isalpha() and len(w) > 1 for *_, w in fixed) >= 3:
            templates[at] = fixed
    holders = Counter(t for t, _ in {(t, at[0]) for at, t in templates.items()})
    return {at for at, t in templates.items() if holders[t] >= least}


def test_templates_match_a_plain_version(spark):
    rng = random.Random(3)
    frames = ["seen by {} in {} at {} with {}", "seen by {} of {} at {}", "{} wrote the {} on day {}", "a b {} c", "{} {} {} {}"]
    fill = lambda: rng.choice(["anna", "ben", "cy", "dora", str(rng.randint(0, 99)), "x" * rng.randint(3, 9)])
    texts = list({"\n".join(f.format(*[fill() for _ in range(4)]) for f in rng.choices(frames, k=4)) + f"\nid{i}" for i in range(150)})
    found = drop_templates(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)).collect()
    gone = dropped_lines(texts, 10)
    assert 0 < len(gone) < 600
    for r in found:
        assert r.text == "\n".join(line for k, line in enumerate(texts[r.doc_id].split("\n")) if (r.doc_id, k) not in gone)


def test_tokens_with_a_digit_anywhere_vary(spark):
    tokens = "7 a7 7a a7b a-7/b2 * a* (ab) a'b a- it's é1é éé".split()
    rows = spark.createDataFrame([(" ".join(tokens),)], "text string").select(F.explode(parsed_lines(F.col("text"))).alias("l"))
    keys = dict(zip(tokens, rows.first().l.tokens))
    assert [t for t, key in keys.items() if key == 0] == ["7", "a7", "7a", "a7b", "a-7/b2", "*", "é1é"]
    assert [t for t, key in keys.items() if key % 2] == ["a'b", "it's", "éé"]


def test_parsing_takes_little_more_time_than_splitting(spark):
    text = F.concat(F.col("id").cast("string"), F.lit("\n".join([" " * 95 + "a"] * 800)))
    docs = spark.range(0, 400, 1, 4).select(text.alias("text")).cache()
    docs.count()

    def seconds(column) -> float:
        def once() -> float:
            start = time.perf_counter()
            docs.select(column).write.format("noop").mode("overwrite").save()
            return time.perf_counter() - start

        return min(once() for _ in range(4))

    assert seconds(parsed_lines(F.col("text"))) < 6 * seconds(words(F.col("text")))


def test_odd_rows(spark):
    rows = [(None, None, None), (1, "", None), (2, "a" * 200_000, None), (2, "a" * 200_000, None), (3, "\n \n", None)]
    found = [(r.text, r.n_lines, r.n_dropped) for r in drop_templates(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(found, key=str) == sorted([(t, 0 if t is None else t.count("\n") + 1, 0) for _, t, _ in rows], key=str)
    assert drop_templates(spark.createDataFrame([], SCHEMA)).count() == 0

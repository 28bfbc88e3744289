"""Splitting, folds and the settings search of the genre classifier.

Splits and folds hash the row key (MD5), so they do not depend on
partitioning or on the order rows arrive in.

The 27-point search needs only additive counts, so instead of fitting the
whole pipeline 81 times it stems the training rows once and derives every
fold's model from per-(fold, genre, term) counts: a fold's training counts are
the totals of the other folds, each vocabulary is a prefix of one ranking per
(fold, min_df), and smoothing only changes the final logarithms. Per-document
work stays inside partitions hashed by doc_id; the per-fold weights that every
task needs are bounded by folds x min_df values x the largest vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songlab.functions.text import text_terms
from songlab.operators.model import fit_text_classifier, model_parts
from songlab.session import materialize, spread

SEED = 42
TRAIN_PERCENT = 80
N_FOLDS = 3
# The settings grid: vocabulary sizes x minimum document frequencies x smoothing.
VOCAB_SIZES = (5000, 10000, 15000)
MIN_DFS = (3, 5, 7)
SMOOTHINGS = (0.5, 1.0, 1.5)
# Mean accuracies closer than this differ by rounding only.
TIED_WITHIN = 1e-9


def hash_bucket(key: F.Column, prefix: str, modulo: int) -> F.Column:
    """First 8 hex digits of md5(prefix || key) as an unsigned integer, modulo ``modulo``."""
    digest = F.md5(F.concat(F.lit(prefix), key.cast("string")))
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return (value % modulo).cast("int")


def split_train_test(df: DataFrame, key: str = "doc_id", seed: int = SEED, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Add ``bucket`` (0-99) and ``split`` ('train' below ``train_percent``, else 'test')."""
    bucket = hash_bucket(F.col(key), f"{seed}:", 100)
    return df.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") < train_percent, "train").otherwise("test")
    )


def assign_folds(df: DataFrame, key: str = "doc_id", k: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """Add ``fold`` in 0..k-1: disjoint, covering, repeatable."""
    return df.withColumn("fold", hash_bucket(F.col(key), f"fold:{seed}:", k))


def labelled_rows(merged: DataFrame) -> DataFrame:
    """Training input: merged rows with a genre and lyrics."""
    return merged.filter(F.col("genre").isNotNull() & F.col("lyrics").isNotNull())


def train_test(merged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of a merged corpus (labelled rows only), split by key hash."""
    split = split_train_test(labelled_rows(merged))
    return split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")


def index_genres(train: DataFrame, label: str = "genre") -> DataFrame:
    """genre, label_index (0.. by falling row count, ties by name), n_docs."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n_docs"))
    # One row per genre reaches this window.
    index = F.row_number().over(Window.orderBy(F.desc("n_docs"), F.asc(label))) - 1
    return counts.select(label, index.cast("int").alias("label_index"), "n_docs")


@dataclass(frozen=True)
class Grid:
    vocab_sizes: tuple[int, ...] = VOCAB_SIZES
    min_dfs: tuple[int, ...] = MIN_DFS
    smoothings: tuple[float, ...] = SMOOTHINGS

    def points(self):
        """(grid_index, vocab_size, min_df, smoothing) in grid order."""
        n_md, n_s = len(self.min_dfs), len(self.smoothings)
        for i, vs in enumerate(self.vocab_sizes):
            for j, md in enumerate(self.min_dfs):
                for k, s in enumerate(self.smoothings):
                    yield i * n_md * n_s + j * n_s + k, vs, md, s


def _other_folds(k: int) -> F.Column:
    return F.filter(F.array(*[F.lit(i) for i in range(k)]), lambda h: h != F.col("fold"))


def cross_validate_grid(train: DataFrame, grid: Grid = Grid(), k: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """Mean k-fold accuracy of every grid point, with the per-fold accuracies.

    ``train`` holds the training rows (doc_id, genre, lyrics), or already
    their classifier ``terms``; rows are stemmed once and hash-partitioned by
    doc_id, which must be unique. A ``fold`` column is used as it is. Each fold's model is refit from the other folds' counts: genre
    index, vocabulary (min_df, size) and smoothing, exactly as
    fit_text_classifier would fit it.
    Held-out rows are scored by prior plus count-weighted log likelihoods;
    exact ties go to the lowest label index and an unseen genre counts wrong.
    """
    # Term counts per (doc, term), hash-partitioned by doc_id and kept for the
    # whole search: every per-document aggregation below then runs inside its
    # partition with no further shuffle. A null-term anchor row per document
    # keeps documents without vocabulary terms (scored by priors). Cached
    # rather than checkpointed because a checkpoint does not keep the
    # partitioning; lost blocks are recomputed from the short lineage.
    folded = train if "fold" in train.columns else assign_folds(train, k=k, seed=seed)
    if "terms" in train.columns:
        stemmed = folded.select("doc_id", "fold", "genre", "terms")
    else:
        stemmed = spread(folded).select(
            "doc_id", "fold", "genre", text_terms("lyrics").alias("terms")
        )
    pairs = (
        # After the UDF: Python evaluation does not report its input's partitioning.
        stemmed.repartition("doc_id")
        .select(
            "doc_id", "fold", "genre",
            F.explode_outer(F.concat(F.array(F.lit(None).cast("string")), "terms")).alias("term"),
        )
        .groupBy("doc_id", "fold", "genre", "term")
        .agg(F.count(F.lit(1)).alias("n"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    held: list[DataFrame] = [pairs]
    try:
        return materialize(_grid_accuracies(pairs, grid, k, held))
    finally:
        for df in held:
            df.unpersist()


def _top_terms(term_stats: DataFrame, min_df_values: F.Column, max_vs: int) -> DataFrame:
    """(held, md, term, rank): the ``max_vs`` highest-count terms of each
    (fold, min_df) with their 1-based rank (count descending, then term).

    A histogram of counts per (fold, min_df) gives, for every count value, how
    many eligible terms rank above it; only count values that reach into the
    top ``max_vs`` are kept (at most ``max_vs`` per group, a bounded
    broadcast), and terms are ranked within (fold, min_df, count). No task
    sorts a whole fold's vocabulary; the largest group is the set of terms
    tied at the cutoff count.
    """
    eligible = term_stats.select(
        "held", "term", "cf",
        F.explode(F.filter(min_df_values, lambda md: md <= F.col("df"))).alias("md"),
    )
    above = Window.partitionBy("held", "md").orderBy(F.desc("cf")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cutoffs = (
        eligible.groupBy("held", "md", "cf")
        .agg(F.count(F.lit(1)).alias("n_terms"))
        .withColumn("higher", F.sum("n_terms").over(above) - F.col("n_terms"))
        .filter(F.col("higher") < max_vs)
        .select("held", "md", "cf", "higher")
    )
    within = F.row_number().over(Window.partitionBy("held", "md", "cf").orderBy("term"))
    return (
        eligible.join(F.broadcast(cutoffs), ["held", "md", "cf"])
        .withColumn("rank", F.col("higher") + within)
        .filter(F.col("rank") <= max_vs)
        .select("held", "md", "term", "rank")
    )


def _keep(df: DataFrame, held: list[DataFrame]) -> DataFrame:
    """Cache a small table reused within the search; released when the search ends."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    held.append(df)
    return df


def _grid_accuracies(pairs: DataFrame, grid: Grid, k: int, held: list[DataFrame]) -> DataFrame:
    max_vs = max(grid.vocab_sizes)

    # Training-side counts of each held-out fold: the sums over the other folds.
    per_fold = (
        pairs.filter(F.col("term").isNotNull())
        .groupBy("fold", "genre", "term")
        .agg(F.sum("n").alias("T"), F.count(F.lit(1)).alias("D"))
    )
    train_counts = _keep(
        per_fold.select(F.explode(_other_folds(k)).alias("held"), "genre", "term", "T", "D")
        .groupBy("held", "genre", "term")
        .agg(F.sum("T").alias("T"), F.sum("D").alias("D")),
        held,
    )

    # Genre index per held-out fold (bounded by folds x genres).
    genre_rows = (
        pairs.filter(F.col("term").isNull())
        .groupBy("fold", "genre").agg(F.count(F.lit(1)).alias("n"))
        .select(F.explode(_other_folds(k)).alias("held"), "genre", "n")
        .groupBy("held", "genre").agg(F.sum("n").alias("n_c"))
    )
    by_held = Window.partitionBy("held")
    labels = _keep(
        genre_rows.withColumn(
            "c", (F.row_number().over(by_held.orderBy(F.desc("n_c"), F.asc("genre"))) - 1).cast("int")
        )
        .withColumn("n_total", F.sum("n_c").over(by_held))
        .withColumn("n_genres", F.count(F.lit(1)).over(by_held)),
        held,
    )
    n_genres = {r.held: r.n_genres for r in labels.select("held", "n_genres").distinct().collect()}

    # One ranking per (fold, min_df); each vocabulary size is a prefix of it.
    term_stats = train_counts.groupBy("held", "term").agg(
        F.sum("T").alias("cf"), F.sum("D").alias("df")
    )
    min_df_values = F.array(*[F.lit(md) for md in grid.min_dfs])
    ranks = _top_terms(term_stats, min_df_values, max_vs)
    ranked_counts = ranks.join(train_counts.select("held", "term", "genre", "T"), ["held", "term"])
    ranked_counts = ranked_counts.join(labels.select("held", "genre", "c"), ["held", "genre"])

    # Class parameters per (fold, min_df, genre): priors and likelihood denominators.
    class_sums = ranked_counts.groupBy("held", "md", "c").agg(
        *[F.sum(F.when(F.col("rank") <= vs, F.col("T")).otherwise(0)).alias(f"S{i}") for i, vs in enumerate(grid.vocab_sizes)]
    )
    vocab_counts = ranks.groupBy("held", "md").agg(
        *[F.count_if(F.col("rank") <= vs).alias(f"V{i}") for i, vs in enumerate(grid.vocab_sizes)]
    )
    class_rows = labels.select(
        "held", "c", "n_c", "n_total", "n_genres", F.explode(min_df_values).alias("md")
    )
    params = class_rows.join(class_sums, ["held", "md", "c"], "left").join(vocab_counts, ["held", "md"], "left")
    cols = []
    for j, s in enumerate(grid.smoothings):
        cols.append(
            (F.log(F.col("n_c") + s) - F.log(F.col("n_total") + F.col("n_genres") * s)).alias(f"prior{j}")
        )
        for i in range(len(grid.vocab_sizes)):
            total = F.coalesce(F.col(f"S{i}"), F.lit(0)) + F.coalesce(F.col(f"V{i}"), F.lit(0)) * s
            cols.append(F.log(total).alias(f"den{i}_{j}"))
    params = _keep(params.select("held", "md", "c", *cols), held)

    # Weights per (fold, term): its rank under every min_df and, for each class that has the term,
    # the logarithm of its smoothed count under every smoothing. Folds, vocabulary sizes and genres
    # bound their number, whatever the corpus, so they are broadcast and no document row moves.
    logs = F.array(*[F.log(F.col("T") + s) for s in grid.smoothings])
    term_ranks = ranks.groupBy("held", "term").agg(F.map_from_entries(F.collect_list(F.struct("md", "rank"))).alias("ranks"))
    term_logs = (
        train_counts.join(labels.select("held", "genre", "c"), ["held", "genre"])
        .join(term_ranks, ["held", "term"])
        .groupBy("held", "term")
        .agg(F.first("ranks").alias("ranks"), F.map_from_entries(F.collect_list(F.struct("c", logs.alias("logs")))).alias("class_logs"))
    )
    weights = F.broadcast(term_logs.withColumnRenamed("held", "fold"))

    # Score held-out rows: every (doc, min_df, class) gets its prior plus, per
    # grid point, the count-weighted log likelihood of its vocabulary terms.
    genre_counts = F.array(*[F.lit(n_genres.get(h, 0)) for h in range(k)])
    rows = (
        pairs.join(weights, ["fold", "term"], "left")
        .filter(F.col("ranks").isNotNull() | F.col("term").isNull())
        .withColumn("md", F.explode(min_df_values))
        .withColumn("rank", F.try_element_at("ranks", F.col("md")))
        .filter(F.col("rank").isNotNull() | F.col("term").isNull())
        .withColumn("c", F.explode(F.sequence(F.lit(0), F.element_at(genre_counts, F.col("fold") + 1) - 1)))
        .join(F.broadcast(params.withColumnRenamed("held", "fold")), ["fold", "md", "c"])
    )
    unseen = F.array(*[F.log(F.lit(float(s))) for s in grid.smoothings])
    rows = rows.withColumn("logs", F.coalesce(F.try_element_at("class_logs", F.col("c")), unseen))
    sums = []
    for i, vs in enumerate(grid.vocab_sizes):
        for j in range(len(grid.smoothings)):
            term = F.col("n") * (F.get("logs", F.lit(j)) - F.col(f"den{i}_{j}"))
            sums.append(F.sum(F.when(F.col("rank") <= vs, term).otherwise(0.0)).alias(f"a{i}_{j}"))
    priors = [F.first(f"prior{j}").alias(f"prior{j}") for j in range(len(grid.smoothings))]
    class_scores = rows.groupBy("doc_id", "fold", "genre", "md", "c").agg(*sums, *priors)

    # Best class per (doc, min_df, grid point); ties to the lowest class index.
    best = []
    for i in range(len(grid.vocab_sizes)):
        for j in range(len(grid.smoothings)):
            score = F.col(f"prior{j}") + F.col(f"a{i}_{j}")
            best.append(F.max(F.struct(score.alias("s"), (-F.col("c")).alias("neg_c"))).alias(f"b{i}_{j}"))
    predicted = class_scores.groupBy("doc_id", "fold", "genre", "md").agg(*best)
    truth = labels.select(F.col("held").alias("fold"), "genre", F.col("c").alias("true_c"))
    judged = predicted.join(truth, ["fold", "genre"], "left")
    hits = [
        F.count_if(-F.col(f"b{i}_{j}.neg_c") == F.col("true_c")).alias(f"h{i}_{j}")
        for i in range(len(grid.vocab_sizes))
        for j in range(len(grid.smoothings))
    ]
    fold_hits = judged.groupBy("fold", "md").agg(F.count(F.lit(1)).alias("n_docs"), *hits)

    # Reshape to one row per grid point with the per-fold accuracies.
    point_rows = []
    for g, vs, md, s in grid.points():
        i, j = grid.vocab_sizes.index(vs), grid.smoothings.index(s)
        point_rows.append(
            F.struct(
                F.lit(g).alias("grid_index"), F.lit(vs).alias("vocab_size"), F.lit(md).alias("md_point"),
                F.lit(float(s)).alias("smoothing"), F.col(f"h{i}_{j}").alias("hits"),
            )
        )
    per_point = (
        fold_hits.select("fold", "md", "n_docs", F.explode(F.array(*point_rows)).alias("p"))
        .filter(F.col("p.md_point") == F.col("md"))
        .select("fold", "p.*", "n_docs")
        .withColumn("acc", F.col("hits") / F.col("n_docs"))
    )
    fold_acc = [F.max(F.when(F.col("fold") == f, F.col("acc"))).alias(f"accuracy_fold{f}") for f in range(k)]
    result = per_point.groupBy("grid_index", "vocab_size", F.col("md_point").alias("min_df"), "smoothing").agg(*fold_acc)
    mean = sum(F.coalesce(F.col(f"accuracy_fold{f}"), F.lit(0.0)) for f in range(k)) / k
    return result.select(
        F.col("grid_index").cast("int"),
        F.col("vocab_size").cast("int"),
        F.col("min_df").cast("int"),
        F.col("smoothing").cast("double"),
        *[F.col(f"accuracy_fold{f}") for f in range(k)],
        mean.alias("mean_accuracy"),
    )


def best_point(cv: DataFrame) -> dict:
    """The grid point with the highest mean accuracy; ties, to within rounding, to the lowest grid_index."""
    points = cv.collect()
    highest = max(p.mean_accuracy for p in points)
    tied = [p for p in points if p.mean_accuracy >= highest - TIED_WITHIN]
    return min(tied, key=lambda p: p.grid_index).asDict()


def refit_best(train: DataFrame, cv: DataFrame) -> tuple[PipelineModel, dict]:
    """Refit the best grid point's model on all training rows; return it and its summary.

    ``train`` may already carry the classifier ``terms`` (see prepare_terms).
    """
    point = best_point(cv)
    model = fit_text_classifier(
        train,
        vocab_size=point["vocab_size"],
        min_df=point["min_df"],
        smoothing=point["smoothing"],
        prepared="terms" in train.columns,
    )
    parts = model_parts(model)
    summary = {
        "grid_index": int(point["grid_index"]),
        "vocab_size": int(point["vocab_size"]),
        "min_df": int(point["min_df"]),
        "smoothing": float(point["smoothing"]),
        "mean_accuracy": float(point["mean_accuracy"]),
        "n_terms": len(parts.vocabulary),
        "n_genres": len(parts.labels),
    }
    return model, summary

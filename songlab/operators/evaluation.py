"""How far test results can be trusted, and what more songs would add to them."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songlab.operators.model import SAVED_SETTINGS, TERMS_COL, genre_term_counts, model_of_counts, prepare_terms
from songlab.operators.scoring import score_terms
from songlab.session import materialize

#: Buckets below which rows train a model of the learning curve.
CURVE_LIMITS = (10, 20, 30, 40, 50, 60, 70, 80)
#: Resamples behind an interval. The share of them below its 2.5% point is then within 0.25% of that, usually.
RESAMPLES = 4000


def confidence_curve(scored: DataFrame) -> IsotonicRegressionModel | None:
    """The share of right predictions as a never falling function of confidence.

    ``scored`` has the prediction, label_index and probability of held-out rows. They are added up per
    confidence with six decimals first, so the fit sees a million points at most. None without rows.
    """
    x = F.round(F.get("probability", F.col("prediction")), 6)
    right = F.coalesce((F.col("prediction") == F.col("label_index")).cast("double"), F.lit(0.0))
    points = scored.groupBy(x.alias("x")).agg(F.avg(right).alias("y"), F.count(F.lit(1)).cast("double").alias("n")).filter("x is not null")
    if points.isEmpty():
        return None
    return IsotonicRegression(featuresCol="x", labelCol="y", weightCol="n", predictionCol="calibrated_confidence").fit(points)


def calibrate(curve: IsotonicRegressionModel | None, predictions: DataFrame) -> DataFrame:
    """``predictions`` with calibrated_confidence, the curve's value at their confidence; null without a curve."""
    if curve is None:
        return predictions.withColumn("calibrated_confidence", F.lit(None).cast("double"))
    return curve.transform(predictions.withColumn("x", F.round("confidence", 6))).drop("x")


def poisson_weight(*key: str) -> Column:
    """A random weight with mean 1 that depends on the key alone."""
    uniform = F.shiftrightunsigned(F.xxhash64(*key), 11) * F.lit(2.0**-53)
    share, reached, weight = math.exp(-1), 0.0, F.lit(0)
    for k in range(1, 19):
        reached += share
        share /= k
        weight = weight + (uniform >= reached).cast("int")
    return weight


def accuracy_intervals(judged: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """total, accuracy and its 95% interval (low, high) per genre, and for all rows under a null genre.

    ``judged`` has genre, artist_name and is_right. Songs of one artist are alike, so a resample gives
    each artist, not each row, a random weight. Rows are added up per artist before they are weighted, and
    all resamples come from one aggregation.
    """
    artists = judged.groupBy("genre", "artist_name").agg(F.count(F.lit(1)).alias("total"), F.count_if("is_right").alias("correct"))
    weighted = artists.withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(resamples - 1)))).withColumn(
        "weight", poisson_weight("artist_name", "resample")
    )
    sums = [F.sum(F.col("weight") * F.col(c)).alias(c) for c in ("total", "correct")]
    per_genre = weighted.groupBy("genre", "resample").agg(*sums)
    overall = per_genre.groupBy("resample").agg(F.sum("total").alias("total"), F.sum("correct").alias("correct"))
    drawn = per_genre.unionByName(overall.withColumn("genre", F.lit(None).cast("string")))
    points = F.percentile_approx(F.when(F.col("total") > 0, F.col("correct") / F.col("total")), [0.025, 0.975], 100_000)
    intervals = drawn.groupBy(F.col("genre").alias("of")).agg(points.alias("points"))
    counts = artists.groupBy("genre").agg(F.sum("total").alias("total"), F.sum("correct").alias("correct"))
    whole = counts.agg(F.sum("total").alias("total"), F.sum("correct").alias("correct")).filter("total > 0")
    return (
        counts.unionByName(whole.withColumn("genre", F.lit(None).cast("string")))
        .join(intervals, F.col("genre").eqNullSafe(F.col("of")))
        .select("genre", "total", (F.col("correct") / F.col("total")).alias("accuracy"), F.col("points")[0].alias("low"), F.col("points")[1].alias("high"))
    )


def learning_curve(
    train: DataFrame, test: DataFrame, limits: Sequence[int] = CURVE_LIMITS, vocab_size: int = SAVED_SETTINGS["vocab_size"],
    min_df: int = SAVED_SETTINGS["min_df"], smoothing: float = SAVED_SETTINGS["smoothing"],
) -> DataFrame:
    """Accuracy on all ``test`` rows of models fitted on the ``train`` rows in buckets below each limit.

    Columns: bucket_limit, n_train, n_terms (vocabulary size), total, correct, accuracy (null without test
    rows). A genre that a model doesn't know counts as wrong. Without vocabulary terms the most frequent
    genre is predicted, and without training rows nothing is right.

    Texts are stemmed once. Each limit adds the term counts of its own rows to those of the limits before.
    """
    spark = train.sparkSession
    limits = sorted(limits)
    terms = materialize(prepare_terms(train).select("bucket", "genre", TERMS_COL))
    asked = materialize(prepare_terms(test).select("genre", TERMS_COL))
    total = asked.count()
    parts, rows = [], []
    for below, limit in zip([0, *limits], limits, strict=False):
        parts.append(materialize(genre_term_counts(terms.filter((F.col("bucket") >= below) & (F.col("bucket") < limit)))))
        counts = reduce(DataFrame.unionByName, parts)
        genres = counts.filter("term is null").groupBy("genre").agg(F.sum("docs").alias("docs")).orderBy(F.desc("docs"), "genre").collect()
        in_use = counts.filter("term is not null").groupBy("term").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= min_df)
        n_terms = in_use.limit(vocab_size).count()
        if n_terms:
            scored = score_terms(model_of_counts(counts, vocab_size, min_df, smoothing), asked)
            correct = scored.filter("prediction = label_index").count()
        else:
            correct = asked.filter(F.col("genre") == genres[0].genre).count() if genres else 0
        rows.append((limit, sum(g.docs for g in genres), n_terms, total, correct, correct / total if total else None))
    return spark.createDataFrame(rows, "bucket_limit int, n_train long, n_terms int, total long, correct long, accuracy double")

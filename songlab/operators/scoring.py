"""Scoring with a fitted classifier and the reports built on the scores.

Scoring is one PipelineModel.transform: the model (K genres x V terms, V
bounded by the vocabulary size) travels to the tasks and every row is scored
where it lies, with no shuffle. Outputs use arrays rather than ML vectors.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songlab.functions.text import has_text
from songlab.operators.model import NORMALIZED_COL, TERMS_COL, model_parts
from songlab.operators.profile import document_terms
from songlab.operators.stages import TextColumnStage


def _labels_array(model: PipelineModel) -> F.Column:
    return F.array(*[F.lit(g) for g in model_parts(model).labels])


def decode_label(index: F.Column, model: PipelineModel) -> F.Column:
    """Genre name for a 0-based label index (null when out of range)."""
    return F.get(_labels_array(model), index.cast("int"))


def scored_columns(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` plus probability and raw_score arrays and the integer prediction."""
    out = model.transform(df)
    return (
        out.withColumn("probability_arr", vector_to_array("probability"))
        .withColumn("raw_score", vector_to_array("rawPrediction"))
        .withColumn("prediction_idx", F.col("prediction").cast("int"))
    )


def score_documents(model: PipelineModel, docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """doc_id, label_index (K if the true genre is unseen), prediction, probability, raw_score."""
    scored = scored_columns(model, docs)
    return scored.select(
        id_col,
        F.col("label").cast("int").alias("label_index"),
        F.col("prediction_idx").alias("prediction"),
        F.col("probability_arr").alias("probability"),
        "raw_score",
    )


def format_probabilities(prob: F.Column, decimals: int = 6) -> F.Column:
    """Probabilities in label order, each with ``decimals`` decimals, joined by ','."""
    return F.array_join(F.transform(prob, lambda p: F.format_string(f"%.{decimals}f", p)), ",")


def holdout_predictions(model: PipelineModel, test: DataFrame) -> DataFrame:
    """The prediction table: doc_id, genre, normalized lyrics, label, prediction,
    predicted_genre, predicted_prob and probability_str."""
    scored = scored_columns(model, test)
    pred = F.col("prediction_idx")
    return scored.select(
        "doc_id",
        "genre",
        F.col(NORMALIZED_COL).alias("lyrics"),
        F.col("label").cast("double").alias("label"),
        pred.cast("double").alias("prediction"),
        decode_label(pred, model).alias("predicted_genre"),
        F.get("probability_arr", pred).alias("predicted_prob"),
        format_probabilities(F.col("probability_arr")).alias("probability_str"),
    )


def holdout_accuracy(scored_docs: DataFrame) -> DataFrame:
    """n_test, n_correct and accuracy over score_documents rows."""
    return scored_docs.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("prediction") == F.col("label_index")).alias("n_correct"),
    ).withColumn(
        "accuracy", F.when(F.col("n_test") > 0, F.col("n_correct") / F.col("n_test"))
    )


def accuracy_by_genre(predictions: DataFrame) -> DataFrame:
    """Per true genre: correct, total and accuracy (recall) from the prediction table."""
    hit = F.col("label") == F.col("prediction")
    return predictions.groupBy("genre").agg(
        F.count_if(hit).alias("correct"), F.count(F.lit(1)).alias("total")
    ).withColumn("accuracy", F.col("correct") / F.col("total"))


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Rows per (true genre, predicted genre) pair that occurs."""
    return predictions.groupBy("genre", "predicted_genre").agg(F.count(F.lit(1)).alias("n_rows"))


def precision_recall_by_genre(predictions: DataFrame) -> DataFrame:
    """Per genre seen as truth or prediction: tp, n_true, n_predicted, precision, recall, f1."""
    hit = (F.col("genre") == F.col("predicted_genre")).cast("long")
    sides = predictions.select(
        F.explode(
            F.array(
                F.struct(F.col("genre").alias("g"), F.lit(1).alias("t"), F.lit(0).alias("p"), hit.alias("tp")),
                F.struct(
                    F.col("predicted_genre").alias("g"), F.lit(0).alias("t"), F.lit(1).alias("p"),
                    F.lit(0).cast("long").alias("tp"),
                ),
            )
        ).alias("s")
    ).select("s.*")
    counts = sides.groupBy("g").agg(
        F.sum("tp").cast("long").alias("tp"),
        F.sum("t").cast("long").alias("n_true"),
        F.sum("p").cast("long").alias("n_predicted"),
    )
    precision = F.when(F.col("n_predicted") > 0, F.col("tp") / F.col("n_predicted"))
    recall = F.when(F.col("n_true") > 0, F.col("tp") / F.col("n_true"))
    out = counts.select(
        F.col("g").alias("genre"), "tp", "n_true", "n_predicted",
        precision.alias("precision"), recall.alias("recall"),
    )
    p, r = F.col("precision"), F.col("recall")
    return out.withColumn("f1", F.when((p + r) > 0, 2 * p * r / (p + r)))


def distinctive_terms_by_genre(weights: DataFrame, k: int = 10) -> DataFrame:
    """Per genre, the ``k`` terms whose likelihood most exceeds their mean over genres."""
    # Added up in one fixed order, so that terms with equal weights get equal lifts.
    values = F.sort_array(F.collect_list("log_likelihood").over(Window.partitionBy("term")))
    mean = F.aggregate(values, F.lit(0.0), lambda total, x: total + x) / F.size(values)
    lifted = weights.withColumn("lift", F.col("log_likelihood") - mean)
    rank = F.row_number().over(Window.partitionBy("genre").orderBy(F.desc("lift"), F.asc("term")))
    return (
        lifted.withColumn("position", rank)
        .filter(F.col("position") <= k)
        .select("genre", F.col("position").cast("int"), "term", "lift")
    )


def on_terms(model: PipelineModel) -> PipelineModel:
    """The model without its text stages, for rows that have their terms already."""
    return PipelineModel(stages=[s for s in model.stages if not isinstance(s, TextColumnStage)])


def score_terms(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(label_index, prediction) of rows (genre, terms); label_index is K for a genre that the model doesn't know."""
    return scored_columns(on_terms(model), rows).select(F.col("label").cast("int").alias("label_index"), F.col("prediction_idx").alias("prediction"))


def contradicted_labels(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows whose genre the model contradicts, with the margin between both raw scores.

    ``rows`` (doc_id, fold, genre, terms) must not have taken part in the model's fit.
    The margin is null for a genre that the model does not know.
    """
    scored = scored_columns(on_terms(model), rows)
    margin = F.get("raw_score", F.col("prediction_idx")) - F.get("raw_score", F.col("label").cast("int"))
    return scored.select(
        "doc_id", "fold", "genre",
        decode_label(F.col("prediction_idx"), model).alias("predicted_genre"),
        margin.alias("margin"),
    ).filter(F.col("genre") != F.col("predicted_genre"))


# ---------------------------------------------------------------- requests


def drop_blank_requests(requests: DataFrame, text_col: str = "lyrics") -> DataFrame:
    """Rows whose text holds a non-whitespace character; null and blank texts go."""
    return requests.filter(has_text(text_col))


def blank_requests(requests: DataFrame, text_col: str = "lyrics") -> DataFrame:
    """The rejected rows: null, empty or whitespace-only texts."""
    return requests.filter(~F.coalesce(has_text(text_col), F.lit(False)))


def scorable_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id with a non-blank text (repeats carry the same text)."""
    return (
        drop_blank_requests(requests)
        .groupBy("request_id")
        .agg(F.min("lyrics").alias("lyrics"))
    )


def confirmed_requests(requests: DataFrame, labels: DataFrame) -> DataFrame:
    """request_id, confirmed genre and text of every labelled request with a non-blank text.

    The text is that of the delivery received first (then submitted first, then the lowest
    text, null first), so redeliveries don't count.
    """
    first = F.min(F.struct("received_at", "submitted_at", "lyrics"))
    texts = requests.groupBy("request_id").agg(first.alias("first")).select("request_id", "first.lyrics")
    confirmed = labels.filter(F.col("genre").isNotNull()).select("request_id", "genre")
    return drop_blank_requests(confirmed.join(texts, "request_id"))


def predict_genre(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` (with ``lyrics``) plus predicted_genre and its probability as confidence."""
    pred = F.col("prediction_idx")
    return scored_columns(model, rows).select(
        *rows.columns,
        decode_label(pred, model).alias("predicted_genre"),
        F.get("probability_arr", pred).alias("confidence"),
    )


def served_accuracy(predicted: DataFrame) -> DataFrame:
    """Per confirmed genre: requests, those predicted right, accuracy and mean confidence."""
    counts = predicted.groupBy("genre").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("genre") == F.col("predicted_genre")).alias("correct"),
        F.avg("confidence").alias("mean_confidence"),
    )
    return counts.select("genre", "total", "correct", (F.col("correct") / F.col("total")).alias("accuracy"), "mean_confidence")


def predict_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """request_id, predicted_genre, confidence and the genre -> probability map."""
    scored = scored_columns(model, requests)
    pred = F.col("prediction_idx")
    return scored.select(
        "request_id",
        decode_label(pred, model).alias("predicted_genre"),
        F.get("probability_arr", pred).alias("confidence"),
        F.map_from_arrays(_labels_array(model), F.col("probability_arr")).alias("probabilities"),
    )


def class_probabilities(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """One row per (request, model genre) with its probability and a winner flag."""
    scored = scored_columns(model, requests)
    exploded = scored.select(
        "request_id", "prediction_idx", F.posexplode("probability_arr").alias("label_index", "probability")
    )
    return exploded.select(
        "request_id",
        decode_label(F.col("label_index"), model).alias("genre"),
        F.col("label_index").cast("int"),
        "probability",
        (F.col("label_index") == F.col("prediction_idx")).alias("is_predicted"),
    )


def top_vs_other(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """The first most probable genre, its probability, and the sum of all the others."""
    scored = scored_columns(model, requests)
    prob = F.col("probability_arr")
    top = F.array_position(prob, F.array_max(prob)) - 1
    others = F.aggregate(
        F.filter(prob, lambda _, i: i != F.col("top_idx")), F.lit(0.0), lambda acc, x: acc + x
    )
    return scored.withColumn("top_idx", top.cast("int")).select(
        "request_id",
        decode_label(F.col("top_idx"), model).alias("top_genre"),
        F.get(prob, F.col("top_idx")).alias("top_probability"),
        others.alias("other_probability"),
    )


def prediction_summary(predictions: DataFrame) -> DataFrame:
    """'genre (xx.xx%)' per request from predict_requests output."""
    return predictions.select(
        "request_id",
        F.format_string("%s (%.2f%%)", F.col("predicted_genre"), F.col("confidence") * 100).alias("summary"),
    )


def _request_terms(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """request_id and terms, made by the model's own text stages."""
    prep = PipelineModel(stages=[s for s in model.stages if isinstance(s, TextColumnStage)])
    return prep.transform(requests).select("request_id", F.col(TERMS_COL).alias("terms"))


def _known_terms(model: PipelineModel, spark: SparkSession) -> DataFrame:
    """The model's vocabulary as a broadcast table; its size is a setting of the model."""
    return F.broadcast(
        spark.createDataFrame(pa.table({"term": pa.array(model_parts(model).vocabulary, pa.string())}))
    )


def request_vocabulary_coverage(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Per request: classifier terms, how many the vocabulary knows, and the share.

    A request's terms lie in one task, so each is counted there and shuffled as one row.
    """
    known = _known_terms(model, requests.sparkSession).withColumn("is_known", F.lit(True))
    counts = (
        _request_terms(model, requests)
        .select("request_id", F.explode_outer("terms").alias("term"))
        .join(known, "term", "left")
        .groupBy("request_id")
        .agg(F.count("term").alias("n_terms"), F.count("is_known").alias("n_known"))
    )
    return counts.withColumn("coverage", F.when(F.col("n_terms") > 0, F.col("n_known") / F.col("n_terms")))


def genre_prior_drift(index_table: DataFrame, predictions: DataFrame) -> DataFrame:
    """Share of each model genre among predictions against its share of training rows.

    Both sides are one row per genre before they meet, so the windows below
    run over at most a few rows per genre.
    """
    whole = Window.partitionBy()
    train = index_table.select(
        "genre", (F.col("n_docs") / F.sum("n_docs").over(whole)).alias("train_share")
    )
    preds = (
        predictions.groupBy(F.col("predicted_genre").alias("genre"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("total", F.sum("n").over(whole))
    )
    joined = train.join(preds, "genre", "left").withColumn("total", F.max("total").over(whole))
    request_share = F.when(F.col("total") > 0, F.coalesce(F.col("n"), F.lit(0)) / F.col("total"))
    return joined.select(
        "genre",
        "train_share",
        request_share.alias("request_share"),
        (request_share - F.col("train_share")).alias("diff"),
    )


def confidence_calibration(predictions: DataFrame, bins: int = 10) -> DataFrame:
    """Holdout reliability: rows, mean confidence and accuracy per confidence bin.

    Bin b holds predicted_prob in [b/bins, (b+1)/bins); a probability of 1
    falls in the last bin. A well-calibrated model has accuracy close to the
    mean confidence in every bin.
    """
    b = F.least(F.floor(F.col("predicted_prob") * bins), F.lit(bins - 1)).cast("int")
    hit = (F.col("label") == F.col("prediction")).cast("int")
    return (
        predictions.select(b.alias("bin"), "predicted_prob", hit.alias("hit"))
        .groupBy("bin")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg("predicted_prob").alias("mean_confidence"),
            F.avg("hit").alias("accuracy"),
        )
        .select(
            "bin",
            (F.col("bin") / bins).alias("low"),
            ((F.col("bin") + 1) / bins).alias("high"),
            "n_rows",
            "mean_confidence",
            "accuracy",
        )
    )


def unknown_request_terms(model: PipelineModel, requests: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent request terms that the model's vocabulary lacks.

    Counts every occurrence (term, occurrences, requests holding it); ties go
    to the smaller term. Terms come from the model's own text stages, and the
    vocabulary (bounded by its size) is broadcast for the anti-join.
    """
    terms = document_terms(_request_terms(model, requests)).join(
        _known_terms(model, requests.sparkSession), "term", "left_anti"
    )
    counts = terms.groupBy("term").agg(
        F.sum("n").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("requests")
    )
    return counts.orderBy(F.desc("occurrences"), F.asc("term")).limit(k)

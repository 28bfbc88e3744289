"""Fitting the genre classifier and reading its parts.

The classifier is a PipelineModel: normalize -> split -> drop stop words ->
stem -> index genres -> count vocabulary terms -> multinomial Naive Bayes.
Stages that learn nothing run once and their output is checkpointed, so the
three fitted stages read the terms instead of recomputing the stemming UDF.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import CountVectorizerModel, StringIndexer, StringIndexerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlab.operators.profile import document_terms
from songlab.operators.stages import (
    LyricsNormalizer,
    RankedVocabulary,
    StopWordFilter,
    TermStemmer,
    TokenSplitter,
)
from songlab.session import materialize, spread

# Settings of the model that serving loads: vocabulary 15,000, min DF 3, smoothing 1.5.
SAVED_SETTINGS = {"vocab_size": 15000, "min_df": 3, "smoothing": 1.5}
# Settings before tuning: vocabulary 10,000, min DF 5, smoothing 1.0.
DEFAULT_SETTINGS = {"vocab_size": 10000, "min_df": 5, "smoothing": 1.0}
# Settings of the model trained on the base corpus alone.
ORIGINAL_SETTINGS = {"vocab_size": 10000, "min_df": 3, "smoothing": 1.5}

NORMALIZED_COL = "normalized_lyrics"
TERMS_COL = "terms"
LABEL_COL = "label"
FEATURES_COL = "features"


def text_stages(text_col: str = "lyrics", stemmed: bool = True) -> list:
    """The stages that turn raw text into classifier terms (they learn nothing)."""
    stages = [
        LyricsNormalizer(inputCol=text_col, outputCol=NORMALIZED_COL),
        TokenSplitter(inputCol=NORMALIZED_COL, outputCol="words"),
        StopWordFilter(inputCol="words", outputCol="filtered_words" if stemmed else TERMS_COL),
    ]
    if stemmed:
        stages.append(TermStemmer(inputCol="filtered_words", outputCol=TERMS_COL))
    return stages


def prepare_terms(
    rows: DataFrame, text_col: str = "lyrics", label_col: str = "genre", stemmed: bool = True
) -> DataFrame:
    """Labelled rows with their classifier ``terms`` (the model's text stages applied).

    Rows with a null label or text are dropped; small inputs are spread over
    the cores first so the stemming UDF runs in parallel.
    """
    kept = spread(rows.filter(F.col(text_col).isNotNull() & F.col(label_col).isNotNull()))
    return PipelineModel(stages=text_stages(text_col, stemmed)).transform(kept)


def text_classifier_pipeline(
    vocab_size: int = SAVED_SETTINGS["vocab_size"],
    min_df: int = SAVED_SETTINGS["min_df"],
    smoothing: float = SAVED_SETTINGS["smoothing"],
    text_col: str = "lyrics",
    label_col: str = "genre",
    stemmed: bool = True,
) -> Pipeline:
    """The classifier as an unfitted Pipeline, for Spark's own tuning tools.

    Fitting it gives the same model as :func:`fit_text_classifier`, which is
    the faster path for a single fit (it stems once and fits Naive Bayes from
    sparse per-genre totals).
    """
    return Pipeline(
        stages=[
            *text_stages(text_col, stemmed),
            StringIndexer(
                inputCol=label_col, outputCol=LABEL_COL, handleInvalid="keep", stringOrderType="frequencyDesc"
            ),
            RankedVocabulary(inputCol=TERMS_COL, outputCol=FEATURES_COL, vocabSize=vocab_size, minDF=min_df),
            NaiveBayes(featuresCol=FEATURES_COL, labelCol=LABEL_COL, smoothing=smoothing, modelType="multinomial"),
        ]
    )


def fit_text_classifier(
    train: DataFrame,
    vocab_size: int = SAVED_SETTINGS["vocab_size"],
    min_df: int = SAVED_SETTINGS["min_df"],
    smoothing: float = SAVED_SETTINGS["smoothing"],
    text_col: str = "lyrics",
    label_col: str = "genre",
    stemmed: bool = True,
    prepared: bool = False,
) -> PipelineModel:
    """Fit the text-to-genre PipelineModel on labelled rows.

    Genres are indexed by falling frequency (ties by name); an unseen genre
    maps to index K when scoring. Rows with a null label or text are skipped.
    With ``prepared=True`` the rows already carry the ``terms`` column made by
    :func:`prepare_terms`, so the text is not processed again.
    """
    prep = PipelineModel(stages=text_stages(text_col, stemmed))
    if prepared:
        terms = train.filter(F.col(label_col).isNotNull()).select(label_col, TERMS_COL)
    else:
        terms = materialize(prepare_terms(train, text_col, label_col, stemmed).select(label_col, TERMS_COL))
    indexer = StringIndexer(
        inputCol=label_col, outputCol=LABEL_COL, handleInvalid="keep", stringOrderType="frequencyDesc"
    ).fit(terms)
    vocabulary = RankedVocabulary(
        inputCol=TERMS_COL, outputCol=FEATURES_COL, vocabSize=vocab_size, minDF=min_df
    ).fit(terms)
    per_genre = class_term_totals(indexer.transform(terms), vocabulary.vocabulary)
    bayes = NaiveBayes(
        featuresCol=FEATURES_COL,
        labelCol=LABEL_COL,
        weightCol="n_docs",
        smoothing=smoothing,
        modelType="multinomial",
    ).fit(per_genre)
    return PipelineModel(stages=[*prep.stages, indexer, vocabulary, bayes])


def class_term_totals(indexed: DataFrame, vocabulary: list[str]) -> DataFrame:
    """One weighted row per genre holding what multinomial Naive Bayes learns from.

    Naive Bayes needs only each genre's document count N_c and its per-term
    occurrence totals T_c. They are summed sparsely, (label, term) pairs with
    map-side combining, instead of adding dense vocabulary-length vectors in
    every partition. The row for genre c has features T_c / N_c and weight N_c,
    so the weighted sums Naive Bayes forms are exactly N_c and T_c.
    """
    spark = indexed.sparkSession
    size = len(vocabulary)
    # The vocabulary is capped by the vocabulary size: a bounded broadcast.
    vocab = F.broadcast(
        spark.createDataFrame(
            pa.table({"term_index": pa.array(range(size), pa.int32()), "term": pa.array(vocabulary, pa.string())})
        )
    )
    docs = indexed.groupBy(LABEL_COL).agg(F.count(F.lit(1)).cast("double").alias("n_docs"))
    counts = (
        indexed.select(LABEL_COL, F.explode_outer(TERMS_COL).alias("term"))
        .join(vocab, "term")
        .groupBy(LABEL_COL, "term_index")
        .agg(F.count(F.lit(1)).cast("double").alias("n"))
    )
    return weighted_genres(docs, counts, size)


def weighted_genres(docs: DataFrame, counts: DataFrame, size: int) -> DataFrame:
    """The rows of :func:`class_term_totals`, from document counts (label, n_docs) and
    term counts (label, term_index, n) over a vocabulary of ``size`` terms."""
    # Every (genre, term) slot, genres x vocabulary rows: bounded by the vocabulary size.
    slots = docs.select(
        LABEL_COL, "n_docs", F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("term_index")
    )
    entries = (
        slots.join(counts, [LABEL_COL, "term_index"], "left")
        .groupBy(LABEL_COL, "n_docs")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("term_index", F.coalesce("n", F.lit(0.0)).alias("n")))
            ).alias("entries")
        )
    )
    dense = F.transform("entries", lambda e: e["n"] / F.col("n_docs"))
    return entries.select(LABEL_COL, "n_docs", array_to_vector(dense).alias(FEATURES_COL))


def genre_term_counts(rows: DataFrame) -> DataFrame:
    """(genre, term, n, docs): how often each genre has a term, and in how many texts.

    ``rows`` has genre and terms. Under a null term, ``docs`` counts all of a genre's texts. Counts of
    different rows can be added up, so they can be kept and extended.
    """
    # No term is empty, so an empty one in every text counts the texts.
    marked = rows.select("genre", F.concat(F.array(F.lit("")), F.coalesce(TERMS_COL, F.array().cast("array<string>"))).alias(TERMS_COL))
    counts = document_terms(marked, TERMS_COL).groupBy("genre", "term").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("docs"))
    return counts.withColumn("term", F.when(F.col("term") != "", F.col("term")))


def model_of_counts(counts: DataFrame, vocab_size: int, min_df: int, smoothing: float) -> PipelineModel:
    """The model that :func:`fit_text_classifier` would fit on all rows behind ``counts``.

    Rows for one genre and term may be spread over several counts.
    """
    counts = materialize(counts.groupBy("genre", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    genres = counts.filter("term is null").select("genre", "docs").collect()
    labels = [g.genre for g in sorted(genres, key=lambda g: (-g.docs, g.genre))]
    ranked = (
        counts.filter("term is not null").groupBy("term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .filter(F.col("docs") >= min_df).orderBy(F.desc("n"), F.asc("term")).limit(vocab_size)
    )
    # Bounded by vocab_size, as in every fitted model.
    vocabulary = [r.term for r in ranked.collect()]
    if not vocabulary:
        raise ValueError(f"empty vocabulary: no term occurs in {min_df} or more documents")
    indexer = StringIndexerModel.from_labels(labels, inputCol="genre", outputCol=LABEL_COL, handleInvalid="keep")
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, inputCol=TERMS_COL, outputCol=FEATURES_COL)
    spark = counts.sparkSession
    places = F.broadcast(spark.createDataFrame(pa.table({"term_index": pa.array(range(len(vocabulary)), pa.int32()), "term": pa.array(vocabulary, pa.string())})))
    indexed = indexer.transform(counts)
    per_genre = weighted_genres(
        indexed.filter("term is null").select(LABEL_COL, F.col("docs").cast("double").alias("n_docs")),
        indexed.join(places, "term").select(LABEL_COL, "term_index", F.col("n").cast("double").alias("n")),
        len(vocabulary),
    )
    bayes = NaiveBayes(featuresCol=FEATURES_COL, labelCol=LABEL_COL, weightCol="n_docs", smoothing=smoothing, modelType="multinomial").fit(per_genre)
    return PipelineModel(stages=[*text_stages(), indexer, vectorizer, bayes])


@dataclass(frozen=True)
class ModelParts:
    """The fitted pieces of a classifier, found by type rather than position."""

    labels: list[str]
    vocabulary: list[str]
    bayes: NaiveBayesModel


def _stage(model: PipelineModel, kind: type):
    found = [s for s in model.stages if isinstance(s, kind)]
    if len(found) != 1:
        raise ValueError(f"expected one {kind.__name__} stage, found {len(found)}")
    return found[0]


def model_parts(model: PipelineModel) -> ModelParts:
    """Genre labels, vocabulary and Naive Bayes stage of a fitted classifier."""
    indexer: StringIndexerModel = _stage(model, StringIndexerModel)
    vectorizer: CountVectorizerModel = _stage(model, CountVectorizerModel)
    return ModelParts(list(indexer.labels), list(vectorizer.vocabulary), _stage(model, NaiveBayesModel))


def naive_bayes_weights(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per (genre, vocabulary term): label_index, term_index, log_prior, log_likelihood.

    The weights already live on the driver inside the fitted model (K x V,
    V bounded by the vocabulary size), so they are handed to Spark via Arrow.
    """
    parts = model_parts(model)
    k, v = len(parts.labels), len(parts.vocabulary)
    theta = parts.bayes.theta.toArray()
    pi = parts.bayes.pi.toArray()
    frame = pd.DataFrame(
        {
            "genre": np.repeat(np.array(parts.labels, dtype=object), v),
            "label_index": np.repeat(np.arange(k, dtype=np.int32), v),
            "term": np.tile(np.array(parts.vocabulary, dtype=object), k),
            "term_index": np.tile(np.arange(v, dtype=np.int32), k),
            "log_prior": np.repeat(pi, v),
            "log_likelihood": theta.reshape(-1),
        }
    )
    return spark.createDataFrame(
        pa.Table.from_pandas(frame, preserve_index=False),
        "genre string, label_index int, term string, term_index int, log_prior double, log_likelihood double",
    )

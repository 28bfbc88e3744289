"""Pipeline stages of the genre classifier.

Text stages are persistable Python transformers whose work is built-in Spark
expressions (plus one Arrow UDF for stemming). The vocabulary estimator ranks
terms with DataFrame aggregations and returns Spark's own CountVectorizerModel,
so a fitted classifier saves and loads as one PipelineModel folder. Class paths
here are part of the saved format: keep them stable.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songlab.functions.text import (
    english_stop_words,
    normalize_text,
    remove_stop_words,
    stem_terms,
    tokenize,
)


class TextColumnStage(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """A transformer that adds ``outputCol`` as a function of ``inputCol``."""

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _expression(self, c):
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), self._expression(F.col(self.getInputCol())))


class LyricsNormalizer(TextColumnStage):
    """Text -> lowercase ASCII words, digits and underscores separated by single spaces."""

    def _expression(self, c):
        return normalize_text(c)


class TokenSplitter(TextColumnStage):
    """Normalized text -> ordered token list without empty tokens."""

    def _expression(self, c):
        return tokenize(c)


class StopWordFilter(TextColumnStage):
    """Token list -> the same list without stop words (ignoring case), order and repeats kept."""

    stopWords = Param(
        Params._dummy(), "stopWords", "words to drop", typeConverter=TypeConverters.toListString
    )

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, stopWords=None):
        super(TextColumnStage, self).__init__()
        self._setDefault(stopWords=english_stop_words())
        self._set(**self._input_kwargs)

    def getStopWords(self) -> list[str]:
        return self.getOrDefault(self.stopWords)

    def _expression(self, c):
        return remove_stop_words(c, self.getStopWords())


class TermStemmer(TextColumnStage):
    """Token list -> English Snowball (Porter2) stems, same order and length."""

    def _expression(self, c):
        return stem_terms(c)


def vocabulary_table(docs: DataFrame, terms_col: str, vocab_size: int, min_df: int) -> DataFrame:
    """Vocabulary as a table (term, term_index, doc_freq, total_count).

    Terms in at least ``min_df`` documents, the ``vocab_size`` with the highest
    total count, ties by term ascending. Document frequency and total count
    come from one map-side-combined aggregation over two explodes; the ranking
    is a bounded top-k.
    """
    # explode_outer keeps the optimizer from re-evaluating an upstream UDF for
    # an inferred non-empty filter; callers pass materialized terms.
    both = docs.select(
        F.explode_outer(F.array_distinct(terms_col)).alias("term"), F.lit(True).alias("_doc")
    ).unionByName(
        docs.select(F.explode_outer(terms_col).alias("term"), F.lit(False).alias("_doc"))
    ).filter(F.col("term").isNotNull())
    stats = both.groupBy("term").agg(
        F.count_if("_doc").alias("doc_freq"), F.count_if(~F.col("_doc")).alias("total_count")
    )
    ranked = (
        stats.filter(F.col("doc_freq") >= min_df)
        .orderBy(F.desc("total_count"), F.asc("term"))
        .limit(vocab_size)
    )
    # At most vocab_size rows reach this window.
    index = F.row_number().over(Window.orderBy(F.desc("total_count"), F.asc("term"))) - 1
    return ranked.select(
        "term", index.cast("int").alias("term_index"), "doc_freq", "total_count"
    )


class RankedVocabulary(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Count-vector vocabulary with a deterministic ranking.

    Keeps terms found in at least ``minDF`` documents and, of those, the
    ``vocabSize`` with the highest total count (ties by term). Fits Spark's
    CountVectorizerModel, so scoring is JVM-side and sparse.
    """

    vocabSize = Param(Params._dummy(), "vocabSize", "largest vocabulary", typeConverter=TypeConverters.toInt)
    minDF = Param(Params._dummy(), "minDF", "fewest documents per term", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, vocabSize=10000, minDF=5):
        super().__init__()
        self._setDefault(vocabSize=10000, minDF=5)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> CountVectorizerModel:
        vocab_size = self.getOrDefault(self.vocabSize)
        table = vocabulary_table(
            dataset, self.getInputCol(), vocab_size, self.getOrDefault(self.minDF)
        )
        # Bounded by vocabSize: the vocabulary is model state, like any fitted model.
        terms = [r.term for r in table.orderBy("term_index").collect()]
        if not terms:
            raise ValueError(
                f"empty vocabulary: no term occurs in {self.getOrDefault(self.minDF)} or more documents"
            )
        return CountVectorizerModel.from_vocabulary(
            terms, inputCol=self.getInputCol(), outputCol=self.getOutputCol()
        )

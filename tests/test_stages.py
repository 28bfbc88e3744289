"""Persistable text stages keep their parameters through save and load."""

from __future__ import annotations

import tempfile

from pyspark.ml import PipelineModel

from songlab.operators.stages import LyricsNormalizer, StopWordFilter, TermStemmer, TokenSplitter


def test_text_stages_round_trip_with_custom_stop_words(spark):
    stages = [
        LyricsNormalizer(inputCol="lyrics", outputCol="norm"),
        TokenSplitter(inputCol="norm", outputCol="words"),
        StopWordFilter(inputCol="words", outputCol="kept", stopWords=["la", "oh"]),
        TermStemmer(inputCol="kept", outputCol="terms"),
    ]
    model = PipelineModel(stages=stages)
    path = tempfile.mkdtemp(prefix="songlab-stages-") + "/text"
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    assert [type(s).__name__ for s in loaded.stages] == [type(s).__name__ for s in stages]
    assert loaded.stages[2].getStopWords() == ["la", "oh"]
    df = spark.createDataFrame([("La la, OH running the dogs",), (None,)], "lyrics string")
    before = [r.terms for r in model.transform(df).collect()]
    after = [r.terms for r in loaded.transform(df).collect()]
    assert before == after == [["run", "the", "dog"], None]

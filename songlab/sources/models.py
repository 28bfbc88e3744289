"""Model folders: a fitted classifier saves as one PipelineModel folder."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.tuning import CrossValidatorModel, TrainValidationSplitModel
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import SparkSession


def save_model(model: PipelineModel, path: str) -> None:
    """Write ``model`` (every stage, text normalization included) to ``path``, overwriting."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a classifier saved by :func:`save_model`; this package must be importable."""
    return PipelineModel.load(path)


def plain_model(model: object) -> PipelineModel:
    """The classifier itself: the best model of a tuned one, a plain one as it is.

    Raises ValueError for anything else.
    """
    if isinstance(model, (CrossValidatorModel, TrainValidationSplitModel)):
        model = model.bestModel
    if not isinstance(model, PipelineModel):
        raise ValueError(f"expected a fitted or tuned PipelineModel, got {type(model).__name__}")
    return model


def load_any_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a classifier from a folder that holds a plain or a tuned model."""
    return plain_model(DefaultParamsReader.loadParamsInstance(path, spark))

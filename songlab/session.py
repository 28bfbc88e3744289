"""Where jobs keep intermediate and output data, taken from the session.

Jobs never create or stop a session. Shared storage comes from the cluster's
``spark.checkpoint.dir`` setting; outputs may be redirected with
``songlab.output.dir``.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "songlab.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session; registers it for checkpoint()."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``songlab.output.dir`` or a folder beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return base.rstrip("/") + "/songlab-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` (nothing is ever reused or deleted)."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Reused intermediate tables go through here so that a lost executor re-reads
    the checkpoint instead of recomputing (for instance) the stemming UDF.
    The physical partitioning of ``df`` is kept.
    """
    checkpoint_dir(df.sparkSession)
    # Writing checkpoint files re-runs the plan unless it is persisted, so the
    # rows are held for the duration of the write and released right after.
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()


PYTHON_PARTITIONS_CONF = "songlab.python.partitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal ``df`` out to the number of tasks that ``songlab.python.partitions`` names.

    Python work such as stemming runs once per input split. Where a table lies in fewer
    files than the cluster has cores, set the number to use them all; if it is unset, the
    rows stay as they were read.
    """
    partitions = df.sparkSession.conf.get(PYTHON_PARTITIONS_CONF, None)
    return df.repartition(int(partitions)) if partitions else df

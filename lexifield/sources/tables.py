"""Table access and session-level helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition ``df`` on ``cols`` only when its scan gives too few tasks.

    A large input arrives in many file splits and is left alone, so no raw
    text is shuffled at scale; a small single-row-group file is spread over
    the cluster's cores before per-row work such as tokenising.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, *cols) if cols else df.repartition(parallelism)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state, made the context's checkpoint folder.

    It is the session's ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session without either setting gets a
    private temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not base and not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="lexifield-")
    if not current:
        sc.setCheckpointDir(base)
        current = sc.getCheckpointDir()
    return base or current


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables and streaming checkpoints, under ``checkpoint_dir``."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"

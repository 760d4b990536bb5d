"""Loading the input tables and the session's shared working folder."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and job outputs that all machines share.

    It is the session's ``spark.checkpoint.dir``.  A session that runs on one
    machine may leave it unset and gets a folder of its own; on a cluster a
    missing setting is an error, since executors can't see each other's
    local folders."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="gwasflow-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return os.path.join(shared_dir(spark), "gwasflow", f"{job}-{uuid.uuid4().hex[:12]}")


def output_dir(spark: SparkSession, job: str) -> str:
    """The stable folder of ``job`` below the shared folder.

    Jobs that replace their earlier output (per study, per
    chromosome) write here, so that a rerun replaces what the last run
    wrote instead of starting a new folder."""
    return os.path.join(shared_dir(spark), "gwasflow", job)


def source_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder of ``job`` for one input source (a table path), so that
    state kept between runs -- stream checkpoints, manifest versions -- is
    never shared between different inputs."""
    place = source if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return os.path.join(output_dir(spark, job), tag)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared folder and drop its lineage, so
    that losing the executors that computed it loses nothing."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to a new place in the shared folder and read it back.

    ``options`` go to the Parquet writer.

    Spark then knows its true size, so it broadcasts the table in joins
    exactly if it is small enough."""
    path = new_output_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

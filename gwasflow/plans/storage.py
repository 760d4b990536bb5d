"""Jobs that store statistics and the reference panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gwasflow.plans.cleaning import panel, typed_stats
from gwasflow.sources import sumstats as ss
from gwasflow.sources.tables import output_dir
from gwasflow.sources.writers import write_by_chromosome
from gwasflow.sources import writers


def write_sumstats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every study's typed rows as gzip-compressed tab-separated text
    with a header (``sumstats`` below the shared folder), replacing each
    study's earlier output; returns rows written per study."""
    return writers.write_sumstats(typed_stats(spark, data_dir), output_dir(spark, "sumstats"))


def write_reference_by_chromosome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the filtered panel partitioned by chromosome, replacing the
    earlier dataset, so that one chromosome (22 for build detection) can be
    read alone; returns rows written per chromosome."""
    return write_by_chromosome(ss.read_reference(panel(spark, data_dir)), output_dir(spark, "reference"))

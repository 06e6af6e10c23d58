"""Reading the input tables of a base folder (one Parquet dataset per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Rebalance the scan of a small table that yields far fewer partitions than there are cores.

    Spark already splits a scan by the number of cores, but into pieces of at least
    ``spark.sql.files.openCostInBytes`` (4 MB).  Only a table below that size per core can fill less
    than half of the cores, so no large table is shuffled here.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base``; column pruning and filters reach the scan."""
    return spread(spark.read.parquet(table_path(base, name)))

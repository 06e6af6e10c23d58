"""Census lines ingested as a restartable stream.

The final table equals the batch ingest over all lines: the same parsing,
null and quarantine rules, one row per well-formed line, exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tabulon.session import stream_folder
from tabulon.sources import census_files as cf
from tabulon.streaming import common


def ingest_stream(spark: SparkSession, base: str, folder: str, max_files: int | None = None) -> DataFrame:
    """Run (or resume) the stream into ``folder`` and return the typed rows so far."""
    schema = spark.read.parquet(os.path.join(base, "census_lines.parquet")).schema
    lines = common.read_stream(spark, base, "census_lines", schema, max_files)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows, quarantine = cf.parse_lines(batch)
        common.write_batch(rows, folder, "rows", batch_id)
        common.write_batch(quarantine, folder, "quarantine", batch_id)

    common.run_available(lines.writeStream.foreachBatch(each_batch), os.path.join(folder, "checkpoint"))
    row_schema = cf.parse_lines(spark.createDataFrame([], schema))[0].schema
    return common.read_output(spark, folder, "rows", row_schema)


def census_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    return ingest_stream(spark, base, stream_folder(spark, "census_stream_ingest", base))

"""Streaming scans of the input tables, in file order, with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.sources.schemas import INPUTS
from riskframe.sources.tables import table_path

INGESTED_AT = "ingested_at"


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
    folder: bool | None = None,
) -> DataFrame:
    """Stream table ``name`` of ``data_dir``: a folder of files, or one file.

    ``folder`` says whether ``<name>.parquet`` is a folder; when None the path's own
    file system is asked. New files are picked up in
    modification order, ``max_files_per_trigger`` at a time.
    """
    reader = spark.readStream.schema(INPUTS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    is_folder = _is_folder(spark, path) if folder is None else folder
    if is_folder:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, on whatever file system it names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def stamp_ingestion(df: DataFrame) -> DataFrame:
    """Add ``ingested_at``, the micro-batch time, as the stream's watermark column.

    Event time arrives out of order and sometimes hours late; a watermark on
    it would make Spark drop late fills. The ingestion stamp only bounds how
    long state is kept, never which rows are processed.
    """
    return df.withColumn(INGESTED_AT, F.current_timestamp())

"""Typed scans of the input tables.

Each table is one Parquet dataset (a file or a folder of files) named after
the table inside a data folder. Scans always use the declared schema; broker
text numbers are cast right after the scan so no operator sees text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numeric import parse_broker_number
from riskframe.sources import schemas

SNAPSHOT_KINDS = ("accounts", "broker_orders", "positions", "option_contracts")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (``<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one input table with its declared schema (no inference)."""
    return spark.read.schema(schemas.INPUTS[name]).format(fmt).load(_location(data_dir, name, fmt))


def _location(data_dir: str, name: str, fmt: str) -> str:
    return table_path(data_dir, name) if fmt == "parquet" else os.path.join(data_dir, name)


def type_positions(positions: DataFrame) -> DataFrame:
    """Cast the broker's position text numbers to doubles; null stays null."""
    return positions.select(
        "account_id",
        "symbol",
        *[
            parse_broker_number(F.col(c)).alias(c)
            for c in ("qty", "avg_entry_price", "market_value", "cost_basis", "unrealized_pl")
        ],
    )


def scan_snapshot(spark: SparkSession, kind: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Load one broker snapshot (accounts, orders, positions or contracts), typed.

    ``path`` is the snapshot's own location (file or folder of pages). Account
    equity stays text here because planning treats empty text as zero; position
    numbers are cast to doubles.
    """
    if kind not in SNAPSHOT_KINDS:
        raise ValueError(f"unknown snapshot kind {kind!r}; expected one of {SNAPSHOT_KINDS}")
    df = spark.read.schema(schemas.INPUTS[kind]).format(fmt).load(path)
    if kind == "positions":
        return type_positions(df)
    return df


class Tables:
    """Lazy, typed access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.INPUTS:
            raise AttributeError(name)
        if name in SNAPSHOT_KINDS:
            return scan_snapshot(self.spark, name, self.table_path(name), self.fmt)
        return read_table(self.spark, self.data_dir, name, self.fmt)

    def table_path(self, name: str) -> str:
        return _location(self.data_dir, name, self.fmt)


def read_trade_updates(
    spark: SparkSession, path: str, streaming: bool = False, fmt: str = "parquet"
) -> DataFrame:
    """Read the order-update log at ``path`` with its nested schema.

    ``streaming`` gives a streaming DataFrame over the files as they arrive (a
    replayable log); otherwise the history as a batch. ``fmt`` is 'parquet' or
    'json' (one update per line).
    """
    reader = spark.readStream if streaming else spark.read
    return reader.schema(schemas.TRADE_UPDATES).format(fmt).load(path)

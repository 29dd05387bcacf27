"""Idempotent Parquet sinks: merge by key, partition by a function of the key.

A merge takes the rows of the touched partitions that the batch does not replace,
adds the batch, checkpoints the result (so that the write never reads its own
target) and overwrites those partitions. Spark swaps partitions in when the whole
write has succeeded, so a write that fails leaves the table as it was. Writing the
same batch again, or a replayed micro-batch, replaces rows with equal keys and never
duplicates them. Partition columns must be a function of the key; a table without any
is partitioned by a hash of the key.

Rows that never change once written, such as events, need no merge: ``insert_new`` appends
those whose key the table lacks. The outbox of order requests is a log: writes append to it,
and readers take the newest row of each request.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import checkpoint_root
from riskframe.sources.schemas import ORDER_REQUEST_COLUMNS, ORDER_REQUEST_SCHEMA

OUTBOX_KEY = ["intent_id", "role"]
OUTBOX_BLOCK = "intent_block"
# Intent ids come from one increasing sequence, so an id block groups
# requests written at about the same time and a batch touches few blocks.
INTENT_BLOCK_SIZE = 10_000_000

KEY_BUCKET = "key_bucket"
KEY_BUCKETS = 16


def read_existing(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The table at ``path`` read with ``schema``, or None when nothing is there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``; no rows when nothing was written yet."""
    existing = read_existing(spark, path, schema)
    return spark.createDataFrame([], schema) if existing is None else existing


def merge_by_key(updates: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = ()) -> None:
    """Upsert ``updates`` into the Parquet table at ``path`` by ``keys``."""
    spark = updates.sparkSession
    keys, partition_by = list(keys), list(partition_by)
    if not partition_by:
        updates = updates.withColumn(KEY_BUCKET, F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS)).cast("int"))
        partition_by = [KEY_BUCKET]
    batch = updates.dropDuplicates(keys)
    existing = read_existing(spark, path, batch.schema)
    if existing is None:
        write_partitions(batch, path, partition_by, "errorifexists")
        return
    # The batch feeds the list of touched partitions, the anti-join and the union.
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept = _touched_partitions(existing, batch, partition_by).join(batch.select(*keys), keys, "left_anti")
        checkpoint_root(spark)
        merged = kept.unionByName(batch).checkpoint(eager=True)
        write_partitions(merged, path, partition_by, "overwrite")
    finally:
        batch.unpersist()


def insert_new(rows: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str]) -> None:
    """Append the rows whose key the table at ``path`` lacks; the first row of a key stays.

    No earlier file is changed, and of earlier rows only the keys in the touched partitions are
    read. A write that was lost half-way is completed by writing the same rows again. Keys
    must not be null, and partition columns must be a function of the key.
    """
    keys, partition_by = list(keys), list(partition_by)
    new = rows.dropDuplicates(keys)
    existing = read_existing(rows.sparkSession, path, rows.schema)
    if existing is None:
        write_partitions(new, path, partition_by, "append")
        return
    new = new.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        known = _touched_partitions(existing, new, partition_by).select(*keys)
        write_partitions(new.join(known, keys, "left_anti"), path, partition_by, "append")
    finally:
        new.unpersist()


def write_partitions(rows: DataFrame, path: str, partition_by: list[str], mode: str) -> None:
    """Write few files for each partition, replacing only partitions that have rows."""
    together = rows.hint("rebalance", *(F.col(c) for c in partition_by))
    together.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def _touched_partitions(existing: DataFrame, batch: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows of ``existing`` in the partitions the batch writes.

    The batch's partition values (dates, roles or id blocks; never rows) become
    literals, so the scan prunes other partitions. With two partition columns some
    untouched pairs may be read as well; they are written back as they were.
    """
    touched = batch.select(*partition_by).distinct().collect()
    for i, column in enumerate(partition_by):
        values = {row[i] for row in touched}
        match = F.col(column).isin([v for v in values if v is not None])
        existing = existing.filter(match | F.col(column).isNull() if None in values else match)
    return existing


def write_order_requests(
    requests: DataFrame, path: str, replaces: DataFrame | None = None, block_size: int = INTENT_BLOCK_SIZE,
    distinct: bool = False,
) -> None:
    """Append entry or exit requests to the outbox; readers take the newest row of each (intent_id, role).

    ``replaces`` names earlier requests, by ``intent_id`` and ``role``, whose place these take: those
    that get no new request are withdrawn. No write reads or changes the rows of another, so
    a writer that is lost half-way loses nothing, and one that repeats its rows adds no request.
    Both exits of a fill are in the same write, so they land together. ``distinct`` says that
    ``requests`` has each request once, so that no copies need to be looked for.
    """
    rows = requests.select(*ORDER_REQUEST_COLUMNS)
    rows = (rows if distinct else rows.dropDuplicates(OUTBOX_KEY)).withColumn("withdrawn", F.lit(False))
    if replaces is not None:
        gone = replaces.select(*OUTBOX_KEY).join(rows.select(*OUTBOX_KEY), OUTBOX_KEY, "left_anti")
        rows = rows.unionByName(gone.withColumn("withdrawn", F.lit(True)), allowMissingColumns=True)
    block = F.floor(F.col("intent_id") / F.lit(block_size)).cast("long")
    dated = rows.withColumn("written_at", F.current_timestamp()).withColumn(OUTBOX_BLOCK, block)
    write_partitions(dated, path, ["role", OUTBOX_BLOCK], "append")


def read_order_requests(spark: SparkSession, path: str) -> DataFrame:
    """The requests that stand in the outbox, in request column order; no rows when nothing was written yet."""
    log = read_table(spark, path, f"{ORDER_REQUEST_SCHEMA}, withdrawn boolean, written_at timestamp")
    values = [c for c in log.columns if c not in (*OUTBOX_KEY, "written_at")]
    newest = log.groupBy(*OUTBOX_KEY).agg(F.max_by(F.struct(*values), "written_at").alias("_newest"))
    return newest.select(*OUTBOX_KEY, "_newest.*").filter(~F.col("withdrawn")).select(*ORDER_REQUEST_COLUMNS)

"""Exact duplicates by progressive refinement.

Documents are grouped by length, then by a hash of their first characters. Only
documents whose group still has company are hashed in full, and equal full
hashes make a group of copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.text import ascii_lower, saved

PREFIX_CHARS = 64
#: Surviving groups are told to the second scan as slots, of which there are this many at most.
SLOTS = 1 << 20


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z.

    Returns one row per input row: ``id_col``, ``keep_id`` (the largest id of the
    group, its own when nothing equals it), ``group_size`` and ``kept``. A null
    text counts as empty. Rows that repeat an id count as members each; one row of each
    group is kept, also where the largest id repeats. A null id is smaller than any other.
    An empty table gives no rows, and other columns are ignored.

    The second scan finds the surviving groups through a broadcast set of at most
    ``SLOTS`` numbers. Two groups may share a slot: that costs a full hash, and
    changes no result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        text.alias("text"),
        F.octet_length(text).alias("size"),
        F.xxhash64(ascii_lower(F.left(text, F.lit(PREFIX_CHARS)))).alias("prefix"),
    ).withColumn("slot", F.pmod(F.xxhash64("size", "prefix"), F.lit(SLOTS)))

    with_company = rows.groupBy("size", "prefix", "slot").count().where("count > 1")
    slots = with_company.select("slot").distinct().withColumn("hash_in_full", F.lit(True))
    hashed = saved(
        rows.join(F.broadcast(slots), "slot", "left").select(
            "id",
            # Texts that need no full hash differ in size or prefix, which also spreads them evenly.
            F.when(F.col("hash_in_full"), F.sha2(ascii_lower(F.col("text")), 256))
            .otherwise(F.concat_ws(" ", F.lit("only"), F.col("size").cast("string"), F.col("prefix").cast("string")))
            .alias("content"),
            F.monotonically_increasing_id().alias("number"),
        )
    )
    # Saved, so that the join below has a shuffle of its own, whose large partitions can be split.
    groups = saved(
        hashed.where(~F.startswith("content", F.lit("only ")))
        .groupBy("content")
        .agg(F.max(F.struct("id", "number")).alias("last"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    return hashed.join(groups, "content", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("last").isNull(), F.col("id")).otherwise(F.col("last.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("last.number") == F.col("number"), F.lit(True)).alias("kept"),
    )

"""Mix sources to target weights, in blocks of equal length.

The words of each source are packed into blocks. A source's target says how often
its blocks are taken: whole passes over all of them, then part of one more pass.
Each pass visits the blocks in a pseudorandom order of its own. One more permutation
deals the slots of all sources to the output shards, so that a shard's counts by
source are a multinomial draw, held to the targets over the whole mix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.llm.text import word_count

#: Documents of a source are laid out in this many stretches, so that no task has to order a whole source.
STRETCHES = 4096
#: Slots that one row makes at most.
SLOTS_A_ROW = 1 << 16


def _round_keys(key: np.ndarray, rounds: int = 4) -> list[np.ndarray]:
    return [(key + np.uint64(r + 1)) * np.uint64(0x9E3779B97F4A7C15) for r in range(rounds)]


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Where a pseudorandom permutation of ``0 .. size - 1``, one for each key, sends ``index``.

    A Feistel network over the next even number of bits; results beyond ``size`` go
    through it again until they fall inside.
    """
    index, size, key = (np.asarray(x).astype(np.uint64) for x in (index, size, key))
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, np.uint64(2)).astype(float))).astype(np.uint64) + np.uint64(1)) // np.uint64(2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = _round_keys(key)
    out, open_ = index.copy(), np.arange(len(index))
    while len(open_):
        left, right = out[open_] >> half[open_], out[open_] & mask[open_]
        for k in reversed(keys) if inverse else keys:
            source = left if inverse else right
            mixed = (source ^ k[open_]) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            mixed = (mixed >> np.uint64(32)) & mask[open_]
            left, right = (right ^ mixed, left) if inverse else (right, left ^ mixed)
        out[open_] = (left << half[open_]) | right
        open_ = open_[out[open_] >= size[open_]]
    return out.astype(np.int64)


@F.pandas_udf(T.LongType())
def permuted(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
    """The place of ``index`` in the permutation that ``key`` names."""
    return pd.Series(permute(index.to_numpy(), size.to_numpy(), key.to_numpy()))


@F.pandas_udf(T.LongType())
def unpermuted(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
    """The index that the permutation sends to ``index``."""
    return pd.Series(permute(index.to_numpy(), size.to_numpy(), key.to_numpy(), inverse=True))


def source_targets(sized: DataFrame, weights: tuple[float, ...], most_repeats: int) -> DataFrame:
    """``source, source_no, source_size, target`` for each source.

    Weights repeat over the sources in code point order, null last. Together the
    targets are all words there are. A target stops at ``most_repeats`` times its
    source, and the others share what is left by weight.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = totals.withColumn("source_no", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod("source_no", F.lit(len(weights))) + 1).cast("double")
    most = (F.col("source_size") * most_repeats).cast("double")
    # Sources reach their limit in the order of limit to weight; the level of the rest is highest where that stops.
    onward = W.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(0, W.unboundedFollowing)
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    before = F.sum("most").over(everything) - F.sum("most").over(onward)
    level = (F.sum("source_size").over(everything) - before) / F.sum("weight").over(onward)
    return (
        ranked.withColumns({"weight": weight, "most": most})
        .withColumn("level", level)
        .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_no", "source_size", "target")
    )


def _pieces(sized: DataFrame, targets: DataFrame, block_words: int) -> DataFrame:
    """Cut each document where its source's blocks end: one row per document and block it touches."""
    numbered = targets.select(F.col("source").alias("of_source"), "source_no")
    placed = (
        sized.where("size > 0")
        .join(numbered, F.col("source").eqNullSafe(F.col("of_source")))
        .select("id", "size", "source_no", F.pmod(F.xxhash64("id"), F.lit(STRETCHES)).alias("stretch"))
    )
    stretch_starts = (
        placed.groupBy("source_no", "stretch")
        .agg(F.sum("size").alias("words"))
        .withColumn("begins", F.sum("words").over(W.partitionBy("source_no").orderBy("stretch")) - F.col("words"))
        .drop("words")
    )
    within = F.sum("size").over(W.partitionBy("source_no", "stretch").orderBy("id", "size").rowsBetween(W.unboundedPreceding, 0))
    return (
        placed.withColumn("within", within - F.col("size"))
        .join(stretch_starts, ["source_no", "stretch"])
        .withColumn("start", F.col("begins") + F.col("within"))
        .withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
        .withColumn("from", F.greatest("start", F.col("block") * block_words))
        .withColumn("to", F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words))
        .select(
            "id",
            "source_no",
            "block",
            (F.col("from") - F.col("start")).alias("first_word"),
            (F.col("from") - F.col("block") * block_words).alias("in_block"),
            (F.col("to") - F.col("from")).alias("words"),
        )
    )


def _slots(targets: DataFrame, block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """One row per block that the mix takes: ``source_no, block, take, shard, place``.

    ``take`` is how many of the block's words are used: all, but in the last slot of a source.
    """
    size, b = F.col("source_size"), F.lit(block_words)
    key = F.xxhash64(F.lit(seed), "source_no", "pass")
    plan = (
        targets.where("source_size > 0")
        .withColumn("blocks", F.ceil(size / b))
        .withColumn("tail", size - (F.col("blocks") - 1) * b)
        .withColumn("passes", F.floor(F.col("target") / size))
        .withColumn("rest", F.round(F.col("target") - F.col("passes") * size).cast("long"))
        .withColumn("pass", F.col("passes"))
        # The source's last block is shorter, so it matters whether it is among those of the last pass.
        .withColumn("tail_at", unpermuted(F.col("blocks") - 1, F.col("blocks"), key))
        .withColumn("more", F.ceil(F.col("rest") / b))
        .withColumn("short", F.when(F.col("tail_at") < F.col("more"), b - F.col("tail")).otherwise(0))
        .withColumn("more", F.col("more") + (F.col("more") * b - F.col("short") < F.col("rest")).cast("long"))
        .withColumn("slots", F.col("passes") * F.col("blocks") + F.col("more"))
        .withColumn("slots_before", F.sum("slots").over(W.orderBy("source_no")) - F.col("slots"))
        .withColumn("all_slots", F.sum("slots").over(W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)))
        .where("slots > 0")
        .drop("pass", "source", "target", "short", "more")
    )
    block_size = F.when(F.col("block") == F.col("blocks") - 1, F.col("tail")).otherwise(b)
    taken_before = F.col("turn") * b - F.when(F.col("tail_at") < F.col("turn"), b - F.col("tail")).otherwise(0)
    return (
        plan.withColumn("run", F.explode(F.expr(f"sequence(0L, (slots - 1) div {SLOTS_A_ROW})")))
        .repartition("source_no", "run")
        .withColumn(
            "slot", F.explode(F.expr(f"sequence(run * {SLOTS_A_ROW}, least(slots, (run + 1) * {SLOTS_A_ROW}) - 1)"))
        )
        .withColumn("pass", F.expr("slot div blocks"))
        .withColumn("turn", F.col("slot") % F.col("blocks"))
        .withColumn("block", permuted("turn", "blocks", key))
        .withColumn("dealt", permuted(F.col("slots_before") + F.col("slot"), "all_slots", F.lit(seed).cast("long")))
        .select(
            "source_no",
            "block",
            F.when(F.col("pass") < F.col("passes"), block_size)
            .otherwise(F.least(F.col("rest") - taken_before, block_size))
            .alias("take"),
            F.expr(f"dealt div {shard_blocks}").alias("shard"),
            (F.col("dealt") % shard_blocks).alias("place"),
        )
    )


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``id, source, size`` (in words) of each document."""
    return docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size")
    )


def mix(
    sized: DataFrame, targets: DataFrame, block_words: int = 1024, shard_blocks: int = 1024, seed: int = 17
) -> DataFrame:
    """Say which words of which document go where in the mix.

    ``sized`` comes from :func:`measured` and ``targets`` from :func:`source_targets`.
    Returns ``shard, place`` (of the block in the shard), ``in_block`` (of the piece in
    the block, in words), ``id``, ``first_word`` and ``words``. Each source gives its
    target to the word. No document is taken more often than the target asks of its
    source, rounded up. Empty documents give nothing. The same rows give the same mix,
    however they are partitioned; rows that repeat an id are taken as further documents.
    """
    fits = F.least("words", F.col("take") - F.col("in_block"))
    return (
        _pieces(sized, targets, block_words)
        # The optimizer can't tell how many slots a source makes, so it must not broadcast them.
        .join(_slots(targets, block_words, shard_blocks, seed).hint("merge"), ["source_no", "block"])
        .select("shard", "place", "in_block", "id", "first_word", fits.alias("words"))
        .where("words > 0")
    )


@F.pandas_udf(T.ArrayType(T.StringType()))
def _cut(texts: pd.Series, pieces: pd.Series) -> pd.Series:
    def cut(text, wanted):
        words = text.encode().split()
        return [b" ".join(words[p["first_word"] : p["first_word"] + p["words"]]).decode() for p in wanted]

    return pd.Series([cut(*row) for row in zip(texts, pieces)])


def mixed_text(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of a mix with their text, words joined by single spaces.

    Returns ``shard, place, in_block``, ``id_col``, ``text``. Ordered by the first
    three, the pieces spell the shards. Ids must be unique here.
    """
    wanted = mixed.groupBy("id").agg(
        F.collect_list(F.struct("shard", "place", "in_block", "first_word", "words")).alias("pieces")
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (
        texts.join(wanted, "id")
        .withColumn("cut", _cut("text", F.col("pieces")))
        .select("id", F.explode(F.arrays_zip("pieces", "cut")).alias("piece"))
        .select("piece.pieces.shard", "piece.pieces.place", "piece.pieces.in_block", F.col("id").alias(id_col), F.col("piece.cut").alias("text"))
    )

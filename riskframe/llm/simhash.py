"""Near-duplicates by 64-bit SimHash fingerprints a few bits apart.

Fingerprints are searched by the general pigeonhole principle. The bits are split
into parts, correlated bits together. If two fingerprints differ in at most
``max_bits`` bits, then for any way to hand ``max_bits + 1`` units to the parts,
some part with ``u`` units differs in fewer than ``u`` bits. Each fingerprint
chooses the division that promises it the fewest candidates, so crowded parts get
no unit and are not probed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import smallest_reachable
from riskframe.llm.text import saved

BITS = 64
SEED = 42
#: Shingles of a very long text are hashed and counted in pieces of this many.
PIECE = 1 << 16
#: Candidate counts are estimated from this many low bits of a part.
COUNTED_BITS = 16
#: No part gets more units: two units already mean probing every one-bit neighbour.
MOST_UNITS = 2


def fingerprint_text(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text as a signed 64-bit integer; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(accumulate((len(word) + 1 for word in words), initial=0))
    if len(words) < shingle_words:
        spans = [(0, len(joined) + 1)]
    else:
        spans = list(zip(starts, starts[shingle_words:]))
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(spans), PIECE):
        hashes = [xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in spans[at : at + PIECE]]
        octets = np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id, fingerprint`` for every row."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), simhash(text_col).alias("fingerprint"))


def _bits(values: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones per fingerprint, highest bit first."""
    return np.unpackbits(values.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1)


def part_count(fingerprints_held: int, max_bits: int) -> int:
    """The number of parts that costs least per fingerprint if the bits were random."""

    def cost(parts: int) -> float:
        width = BITS / parts
        wide = max_bits + 1 - parts  # parts with two units
        probes = (parts - wide) + wide * (1 + width)
        return parts + probes * (1 + fingerprints_held / 2.0**width)

    return min(range((max_bits + 2) // 2, max_bits + 2), key=cost)


def _agreement(distinct: DataFrame) -> np.ndarray:
    """How strongly each pair of bits goes together: 64 x 64 absolute correlations."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            signs = 2.0 * _bits(batch.column("fingerprint").to_numpy()) - 1
            both, n = both + signs.T @ signs, n + len(signs)
        if n:
            cells = np.arange(BITS * BITS)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(both.ravel())], names=["cell", "together"])

    cells = distinct.select("fingerprint").mapInArrow(count, "cell long, together double")
    found = cells.groupBy("cell").agg(F.sum("together").alias("together")).toPandas()
    matrix = np.zeros(BITS * BITS)
    matrix[found["cell"]] = found["together"]
    return np.abs(matrix.reshape(BITS, BITS))


def group_bits(agreement: np.ndarray, parts: int) -> list[list[int]]:
    """Split the 64 bits into ``parts`` groups of near-equal size, correlated bits together."""
    free, groups = set(range(BITS)), []
    for left in range(parts, 0, -1):
        group = [min(free)]
        free.discard(group[0])
        while len(group) < -(-(len(free) + len(group)) // left):
            nearest = max(free, key=lambda bit: (agreement[bit, group].mean(), -bit))
            group.append(nearest)
            free.discard(nearest)
        groups.append(sorted(group))
    return groups


def part_values(values: np.ndarray, groups: list[list[int]]) -> np.ndarray:
    """The number that each group's bits spell: one row per fingerprint, one column per part."""
    bits = _bits(values).astype(np.int64)
    return np.stack([bits[:, group] @ (1 << np.arange(len(group))) for group in groups], axis=1)


def choose_units(costs: np.ndarray, units: int) -> np.ndarray:
    """Hand out ``units`` to the parts of each row at the least total cost.

    ``costs[row, part, u]`` is the price of ``u`` units in a part. Dynamic
    programming over the parts, for all rows at once.
    """
    rows, parts, choices = costs.shape
    best = np.full((rows, units + 1), np.inf)
    best[:, 0] = 0
    picks = np.zeros((parts, rows, units + 1), dtype=np.int8)
    for part in range(parts):
        step = np.full((rows, units + 1), np.inf)
        for u in range(choices):
            total = best[:, : units + 1 - u] + costs[:, part, u : u + 1]
            better = total < step[:, u:]
            step[:, u:] = np.where(better, total, step[:, u:])
            picks[part][:, u:][better] = u
        best = step
    chosen, left = np.zeros((rows, parts), dtype=np.int8), np.full(rows, units)
    for part in reversed(range(parts)):
        chosen[:, part] = picks[part][np.arange(rows), left]
        left -= chosen[:, part]
    return chosen


def _part_counts(distinct: DataFrame, groups: list[list[int]]) -> np.ndarray:
    """How many fingerprints have each value in the counted bits of each part."""
    size = 1 << COUNTED_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = part_values(batch.column("fingerprint").to_numpy(), groups) % size
            cells, held = np.unique(low + size * np.arange(len(groups)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(held)], names=["cell", "held"])

    cells = distinct.select("fingerprint").mapInArrow(count, "cell long, held long")
    found = cells.groupBy("cell").agg(F.sum("held").alias("held")).toPandas()
    counts = np.zeros(len(groups) * size)
    counts[found["cell"]] = found["held"]
    return counts.reshape(len(groups), size)


def _unit_costs(counts: np.ndarray, groups: list[list[int]]) -> np.ndarray:
    """Rows to send and candidates to expect, by part, units and counted value."""
    size = counts.shape[1]
    values = np.arange(size)
    costs = np.zeros((len(groups), MOST_UNITS + 1, size))
    for part, group in enumerate(groups):
        hidden = max(0, len(group) - COUNTED_BITS)
        counted = min(len(group), COUNTED_BITS)
        near = sum(counts[part][values ^ (1 << bit)] for bit in range(counted))
        costs[part, 1] = 1 + counts[part] / 2.0**hidden
        costs[part, 2] = 1 + len(group) + ((1 + hidden) * counts[part] + near) / 2.0**hidden
    return costs


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a, b`` of fingerprints that differ in ``max_bits`` bits or fewer.

    ``distinct`` has a column ``fingerprint`` with no value twice. The larger
    fingerprint of a pair probes for the smaller, so each pair appears once per part
    that finds it.
    """
    spark = distinct.sparkSession
    parts = part_count(distinct.count(), max_bits)
    groups = group_bits(_agreement(distinct), parts)
    costs = spark.sparkContext.broadcast(_unit_costs(_part_counts(distinct, groups), groups))

    def table(prints, part, value) -> pa.RecordBatch:
        columns = [pa.array(x) for x in (prints, part.astype(np.int32), value)]
        return pa.RecordBatch.from_arrays(columns, names=["fingerprint", "part", "value"])

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("fingerprint").to_numpy()
            for part, value in enumerate(part_values(prints, groups).T):
                yield table(prints, np.full(len(prints), part), value)

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("fingerprint").to_numpy()
            values = part_values(prints, groups)
            low = values % costs.value.shape[2]
            price = np.stack([costs.value[p][:, low[:, p]].T for p in range(parts)], axis=1)
            units = choose_units(price, max_bits + 1)
            for part, group in enumerate(groups):
                for flip in [0, *(1 << np.arange(len(group)))]:
                    asks = units[:, part] > (1 if flip else 0)
                    if asks.any():
                        yield table(prints[asks], np.full(asks.sum(), part), values[asks, part] ^ flip)

    schema, prints = "fingerprint long, part int, value long", distinct.select("fingerprint")
    held = prints.mapInArrow(entries, schema).alias("held")
    asked = prints.mapInArrow(probes, schema).alias("asked")
    near = (
        (F.col("held.part") == F.col("asked.part"))
        & (F.col("held.value") == F.col("asked.value"))
        & (F.col("held.fingerprint") < F.col("asked.fingerprint"))
        & (F.bit_count(F.col("held.fingerprint").bitwiseXOR(F.col("asked.fingerprint"))) <= max_bits)
    )
    # The optimizer can't tell how many probes there are, so it must not broadcast them.
    return held.join(asked.hint("merge"), near).select(
        F.col("held.fingerprint").alias("a"), F.col("asked.fingerprint").alias("b")
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents that chains of near-equal fingerprints connect.

    Texts are lower-cased (A-Z), cut into words and hashed in shingles of
    ``shingle_words`` words; a shorter text is one shingle. Returns one row per
    input row: ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id of the group (null if none of it has an id). Null, empty and blank texts have fingerprint zero and
    form a group like any other. Repeated ids share a group if their texts do.
    Other columns are ignored.

    Documents with equal fingerprints are searched as one, so copies cost nothing.
    """
    printed = saved(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = saved(printed.groupBy("fingerprint").agg(F.min("id").alias("id")))
    roots = smallest_reachable(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = saved(distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    # Saved, so that the join below has a shuffle of its own, whose large partitions can be split.
    least = saved(rooted.groupBy("root").agg(F.min("id").alias("component_id")))
    groups = rooted.join(least, "root").select("fingerprint", "component_id")
    return printed.join(groups, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )

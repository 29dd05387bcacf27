"""A tree of the beginnings that conversations share, with totals for every subtree.

Totals are computed by time-forward processing. A task takes its nodes in reverse level
order and sends each node's totals to its parent through a priority queue, which hands them
out when the parent's turn comes and keeps what doesn't fit in memory on disk. Shards are
subtrees below the few nodes that very many conversations go through; the totals of shard
roots then pass through those nodes in the same way.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskframe.llm.text import saved

#: Fewer nodes than this stand above all shards, whatever the size of the input.
TOP_NODES = 1 << 14
#: Messages that a queue holds in memory.
HELD_MESSAGES = 200_000
#: Characters of a list of ids that travel together.
LIST_PART = 1 << 20
ROOT = (0, 0)
NODE = "key struct<a long, b long>, parent struct<a long, b long>, shard struct<a long, b long>, depth long, conv_id long, n_convs long, n_bytes long, "
SUMS = "n_children long, n_leaves long, saved long"
TOTALS = f"{NODE}parent_conv_id long, {SUMS}"


class MessageQueue:
    """Hands out messages by key. Sorted runs go to temporary files when memory is full."""

    def __init__(self, held: int = HELD_MESSAGES) -> None:
        self.held, self.count = held, 0
        self.heap: list[tuple] = []
        self.runs: list[tuple[tuple, int, Iterator[tuple]]] = []

    def push(self, key: tuple, message: tuple) -> None:
        self.count += 1  # tells messages of one key apart, so that they are never compared
        heapq.heappush(self.heap, (key, self.count, message))
        if len(self.heap) > self.held:
            self._spill()

    def _spill(self) -> None:
        self.heap.sort()
        file = TemporaryFile()
        for entry in self.heap:
            pickle.dump(entry, file, pickle.HIGHEST_PROTOCOL)
        file.seek(0)
        size, self.heap = len(self.heap), []
        self._add_run(pickle.load(file) for _ in range(size))

    def _add_run(self, run: Iterator[tuple]) -> None:
        if first := next(run, None):
            heapq.heappush(self.runs, (first[:2], id(run), first, run))

    def pop_all(self, key: tuple) -> Iterator[tuple]:
        """The messages sent to ``key``. Keys must be asked for in order."""
        while self.heap and self.heap[0][0] == key:
            yield heapq.heappop(self.heap)[2]
        while self.runs and self.runs[0][0][0] == key:
            _, _, entry, run = heapq.heappop(self.runs)
            self._add_run(run)
            yield entry[2]


def _place(depth: int, shard: tuple, key: tuple) -> tuple:
    return shard, -depth, key


def pass_totals_up(held: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up subtrees. Nodes come by shard, deepest level first, then by key.

    A node's own sums start with what it already has from other shards. Every node but a
    shard's root goes out when its parent is reached, as the parent's conversation is known then.
    """
    queue, done = MessageQueue(held), []

    def result() -> pa.RecordBatch:
        rows = pa.Table.from_pylist(done, schema=SCHEMA).combine_chunks().to_batches()[0]
        done.clear()
        return rows

    for batch in batches:
        for node in batch.to_pylist():
            shard, key = tuple(node["shard"].values()), tuple(node["key"].values())
            n_children, n_leaves, total = node["n_children"], node["n_leaves"], node["saved"]
            for child in queue.pop_all(_place(node["depth"], shard, key)):
                n_children, n_leaves, total = n_children + 1, n_leaves + child["n_leaves"], total + child["saved"]
                done.append(child | {"parent_conv_id": node["conv_id"]})
                if len(done) > 10_000:
                    yield result()
            total += (node["n_convs"] - 1) * node["n_bytes"]
            node |= {"n_children": n_children, "n_leaves": n_leaves or 1, "saved": total}
            if key == shard:
                done.append(node | {"parent_conv_id": None})
            else:
                queue.push(_place(node["depth"] - 1, shard, tuple(node["parent"].values())), node)
        if done:
            yield result()


KEY = pa.struct([("a", pa.int64()), ("b", pa.int64())])
SCHEMA = pa.schema(
    [(name, KEY) for name in ("key", "parent", "shard")]
    + [(name, pa.int64()) for name in ("depth", "conv_id", "n_convs", "n_bytes", "parent_conv_id", "n_children", "n_leaves", "saved")]
)


def _id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of each node, which come in order, to texts of bounded length."""
    rows = ((tuple(r["key"].values()), r["conv_id"]) for batch in batches for r in batch.to_pylist())
    found: list[tuple] = []

    def result() -> pa.RecordBatch:
        keys = pa.array([dict(zip("ab", key)) for key, _, _ in found], KEY)
        columns = [keys, pa.array([f for _, f, _ in found], pa.int64()), pa.array([t for *_, t in found], pa.string())]
        found.clear()
        return pa.RecordBatch.from_arrays(columns, names=["key", "first", "ids"])

    for key, own in groupby(rows, lambda row: row[0]):
        ids, size, first = [], 0, None
        for _, conv in own:
            first = conv if first is None else first
            ids.append(str(conv))
            size += len(ids[-1])
            if size > LIST_PART:
                found.append((key, first, ",".join(ids)))
                ids, size, first = [], 0, None
                yield result()
        if ids:
            found.append((key, first, ",".join(ids)))
        if len(found) > 10_000:
            yield result()
    if found:
        yield result()


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((tuple(r["key"].values()), r["ids"]) for batch in batches for r in batch.to_pylist())
    found: list[tuple] = []

    def result() -> pa.RecordBatch:
        keys = pa.array([dict(zip("ab", key)) for key, _ in found], KEY)
        digests = pa.array([d for _, d in found], pa.string())
        found.clear()
        return pa.RecordBatch.from_arrays([keys, digests], names=["key", "ends_sha256"])

    for key, parts in groupby(rows, lambda row: row[0]):
        digest = sha256()
        for number, (_, ids) in enumerate(parts):
            digest.update(("," * bool(number) + ids).encode())
        found.append((key, digest.hexdigest()))
        if len(found) > 10_000:
            yield result()
    if found:
        yield result()


def _ends(beginnings: DataFrame) -> DataFrame:
    """``key, ends_sha256``: a digest of the ordered ids of the conversations that end at a node.

    Ids are dealt by range, so a node where very many end is spread over tasks. The last
    step reads a few long texts of each.
    """
    ended = beginnings.where("is_end").select("key", "conv_id")
    lists = (
        ended.repartitionByRange("key", "conv_id")
        .sortWithinPartitions("key", "conv_id")
        .mapInArrow(_id_lists, "key struct<a long, b long>, first long, ids string")
    )
    return lists.repartition("key").sortWithinPartitions("key", "first").mapInArrow(
        _list_digests, "key struct<a long, b long>, ends_sha256 string"
    )


def _hashed(seed: int, *columns: Column) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, key, parent, n_bytes, is_end``: every beginning of every conversation, the empty one too.

    The key of a beginning combines a 128-bit hash of each of its turns and their places, so
    that it needs no text, only a running sum over the conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", _hashed(1, role, text).alias("x"), _hashed(2, text, role).alias("y"), F.octet_length(text).alias("n_bytes")
    )
    in_order = W.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "x", "y")
    placed = hashed.withColumn("depth", F.row_number().over(in_order).cast("long"))
    placed = placed.select("*", *(_hashed(i, "depth", "x", "y").alias(c) for i, c in ((3, "own_a"), (4, "own_b"))))
    so_far = in_order.rowsBetween(W.unboundedPreceding, W.currentRow)
    summed = placed.select(
        "*", F.bit_xor("own_a").over(so_far).alias("a"), F.bit_xor("own_b").over(so_far).alias("b"),
        F.lead("depth").over(in_order).isNull().alias("is_end"),
    )
    below = summed.select(
        "conv_id",
        "depth",
        F.struct("a", "b").alias("key"),
        F.struct(F.expr("a ^ own_a as a"), F.expr("b ^ own_b as b")).alias("parent"),
        F.col("n_bytes").cast("long").alias("n_bytes"),
        "is_end",
    )
    root = F.struct(*(F.lit(x).cast("long").alias(c) for c, x in zip("ab", ROOT)))
    counted = turns.groupBy("conv_id").agg(F.lit(False).alias("empty"))
    starts = (
        conversations.select("conv_id").where("conv_id is not null").distinct().join(counted, "conv_id", "full").where("conv_id is not null")
    )
    zero = F.lit(0).cast("long")
    return below.union(
        starts.select("conv_id", zero, root, F.lit(None).cast("struct<a:long,b:long>"), zero, F.coalesce("empty", F.lit(True)))
    )


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, top_nodes: int = TOP_NODES, held: int = HELD_MESSAGES) -> DataFrame:
    """Merge conversations into a tree of their common beginnings.

    ``turns`` has ``conv_id, turn, role, text``. ``conversations`` may name further ids, of
    conversations without turns. Two conversations share a node as long as roles and texts
    are the same. Turns are taken in order, a null first; turns with an equal number are put in a
    fixed order. Null roles and texts are empty, repeated rows are turns each, and rows
    without a ``conv_id`` belong to no conversation. Other columns are ignored. No conversations give no tree.

    Returns one row for each node: ``conv_id`` (the smallest that passes through), ``depth``
    (0: the root, before any turn), ``parent_conv_id`` (null for the root), ``n_convs`` passing
    through, ``n_children``, ``n_leaves`` in the subtree, ``saved_tokens`` (bytes of text that the
    subtree stores once instead of for each conversation) and ``ends_sha256``, a digest of the
    ids of the conversations that end there (in numeric order, with commas). Together,
    ``conv_id`` and ``depth`` are unique.

    The turns of one conversation are put in order by one task, which spills what it can't hold.
    """
    ids = turns.select("conv_id") if conversations is None else conversations
    beginnings = saved(shared_beginnings(turns, ids))
    nodes = saved(
        beginnings.groupBy("key").agg(
            F.first("parent").alias("parent"),
            F.max("depth").alias("depth"),
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.max("n_bytes").alias("n_bytes"),
        )
    )
    # The sum of n_convs is the number of beginnings, so fewer than top_nodes nodes can exceed this share of it.
    share = nodes.agg(F.sum("n_convs")).first()[0] or 0
    busy = F.col("n_convs") * top_nodes > share
    top = saved(nodes.where(busy | F.col("parent").isNull()))
    # Below the top nodes, a conversation stays in the shard that it enters first.
    top_keys = F.broadcast(top.select("key", F.lit(True).alias("is_top")))
    entered = (
        beginnings.join(top_keys, "key", "left").where("is_top is null").groupBy("conv_id").agg(F.min_by("key", "depth").alias("shard"))
    )
    zeros = [F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved")]
    order = ["shard", F.desc("depth"), "key"]
    below = nodes.where(~busy & F.col("parent").isNotNull()).join(entered, "conv_id")
    columns = ["key", "parent", "shard", "depth", "conv_id", "n_convs", "n_bytes"]
    climb = partial(pass_totals_up, held)
    sharded = saved(below.select(*columns, *zeros).repartition("shard").sortWithinPartitions(*order).mapInArrow(climb, TOTALS))
    from_shards = (
        sharded.where("key = shard")
        .groupBy(F.col("parent").alias("key"))
        .agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    )
    root = F.struct(*(F.lit(x).cast("long").alias(c) for c, x in zip("ab", ROOT)))
    joined = top.join(from_shards, "key", "left").withColumn("shard", root)
    sums = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_children", "n_leaves", "saved")]
    upper = joined.select(*columns, *sums).repartition(1).sortWithinPartitions(*order).mapInArrow(climb, TOTALS)
    above = F.broadcast(top.select(F.col("key").alias("parent"), F.col("conv_id").alias("above")))
    lower = sharded.join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).drop("above")
    return (
        lower.unionByName(upper)
        .join(_ends(beginnings), "key", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
        )
    )

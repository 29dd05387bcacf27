"""Find short test items inside long documents by containment.

Items are partitioned by size (number of distinct word shingles). An item's
MinHash sketch is the set of its smallest shingle hashes, and its partition fixes
how many: one more than a document may miss at the wanted containment. A document
that holds enough of an item therefore always meets its sketch, whatever the length
of the document. Documents that meet a sketch are compared shingle by shingle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.text import saved

WORD = re.compile(r"\w+")
#: Hashes of sketches and shingles are told to all tasks as bits of a map of this size.
MAP_BITS = 1 << 26
#: Hashes of words already seen are kept up to this many.
WORDS_KEPT = 1 << 18


class ShingleHasher:
    """Hashes every run of ``n`` words of a text, with word hashes kept between texts."""

    def __init__(self) -> None:
        self.known: dict[str, int] = {}

    def words(self, text: str | None) -> tuple[list[str], np.ndarray]:
        words = WORD.findall((text or "").lower())
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        known = self.known
        for word in set(words).difference(known):
            known[word] = xxhash.xxh64_intdigest(word)
        return words, np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))

    @staticmethod
    def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
        """One slot of the map for each run of ``n`` words."""
        if len(hashes) < n:
            return np.zeros(0, dtype=np.uint64)
        mixed = np.zeros(len(hashes) - n + 1, dtype=np.uint64)
        for at in range(n):
            mixed = (mixed + hashes[at : at + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed ^ (mixed >> np.uint64(29))) % np.uint64(MAP_BITS)


def missable(size: int, containment: float) -> int:
    """How many of ``size`` shingles a document may miss and still hold ``containment`` of them."""
    return size - int(np.ceil(containment * size - 1e-9))


def _item_shingles(items: DataFrame, item_id: str, item_text: str, words: int, containment: float) -> DataFrame:
    """``item, shingle, n_words, n_shingles, slot, in_sketch`` for each distinct shingle of each item."""
    schema = items.select(F.col(item_id).alias("item")).schema.add("shingle", "string").add("n_words", "integer")
    schema = schema.add("n_shingles", "integer").add("slot", "long").add("in_sketch", "boolean")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher()
        for batch in batches:
            for i, text in enumerate(batch.column("text").to_pylist()):
                found, hashes = hasher.words(text)
                n = min(words, len(found))
                if not n:
                    continue
                slots = hasher.shingles(hashes, n).tolist()
                slot_of = {" ".join(found[at : at + n]): slot for at, slot in enumerate(slots)}
                # Sizes are partitioned by powers of two; the largest size of a partition sets the sketch.
                sketch = missable(1 << (len(slot_of) - 1).bit_length(), containment) + 1
                ranked = sorted(slot_of, key=lambda s: (slot_of[s], s))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([batch.column("item")[i].as_py()] * len(ranked), batch.schema.field("item").type),
                        pa.array(ranked),
                        pa.array([n] * len(ranked), pa.int32()),
                        pa.array([len(ranked)] * len(ranked), pa.int32()),
                        pa.array([slot_of[s] for s in ranked], pa.int64()),
                        pa.array([rank < sketch for rank in range(len(ranked))]),
                    ],
                    names=schema.names,
                )

    return items.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).mapInArrow(cut, schema)


def _slot_map(shingles: DataFrame) -> np.ndarray:
    """A bit for each slot that occurs; its size does not depend on the number of shingles."""
    found = (
        shingles.groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
        .toPandas()
    )
    bitmap_bytes = 4096  # of Spark's bitmap functions
    whole = np.zeros(MAP_BITS // 8 + 2 * bitmap_bytes, dtype=np.uint8)
    for bucket, bits in zip(found["bucket"], found["bits"]):
        whole[bucket * bitmap_bytes : (bucket + 1) * bitmap_bytes] = np.frombuffer(bits, dtype=np.uint8)
    return whole


def _on_map(slots: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Which slots have their bit set, by the numbering of Spark's bitmap functions."""
    # Slot 0 lies in bucket 0; slots from 1 on fill the buckets from 1 on, 32,768 each.
    at = slots.astype(np.int64) + 32767
    at[slots == 0] = 0
    return (whole[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    containment: float = 0.8,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Every document and item where the document holds enough of the item.

    Words are runs of letters, digits and underscores, lower-cased. Returns
    ``id_col``, ``item_id``, ``n_shingles`` (distinct shingles of the item),
    ``n_found`` (of those in the document) and ``containment``. An item shorter than
    ``shingle_words`` words is one shingle of its own length; an item without words
    is in no document. Null and empty documents hold nothing. Repeated rows count
    once. Other columns are ignored.
    """
    wanted = saved(_item_shingles(items, item_id, item_text, shingle_words, containment).distinct())
    lengths = [row.n_words for row in wanted.select("n_words").distinct().collect()]  # shingle_words at most
    maps = docs.sparkSession.sparkContext.broadcast((_slot_map(wanted.where("in_sketch")), _slot_map(wanted)))
    id_field = docs.select(F.col(id_col).alias("id")).schema

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, (sketches, all_shingles) = ShingleHasher(), maps.value
        for batch in batches:
            rows, found = [], []
            for i, text in enumerate(batch.column("text")):
                words, hashes = hasher.words(text.as_py())
                slots = {n: hasher.shingles(hashes, n) for n in lengths}
                if not any(_on_map(s, sketches).any() for s in slots.values()):
                    continue
                shared = {
                    " ".join(words[at : at + n]) for n, s in slots.items() for at in np.flatnonzero(_on_map(s, all_shingles))
                }
                rows += [i] * len(shared)
                found += shared
            ids = batch.column("id").take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(found, pa.string())], names=["id", "shingle"])

    met = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        meet, id_field.add("shingle", "string")
    )
    least = F.ceil(containment * F.col("n_shingles") - 1e-9)
    return (
        met.distinct()
        .join(wanted.select("item", "shingle", "n_shingles"), "shingle")
        .groupBy("id", "item", "n_shingles")
        .agg(F.count("*").alias("n_found"))
        .where(F.col("n_found") >= least)
        .select(
            F.col("id").alias(id_col),
            F.col("item").alias(item_id),
            "n_shingles",
            "n_found",
            (F.col("n_found") / F.col("n_shingles")).alias("containment"),
        )
    )

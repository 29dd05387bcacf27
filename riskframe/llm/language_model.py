"""Score texts with a hashed maximum-entropy model of the next word.

The model gives a word's class from the words before it, and the word from its class. The
first part is a softmax over classes whose features are hashed: the word before, the
classes of the two before (n-grams) and the class of the third before (a skip). The second
part has the word's share of its class. Every task adds up gradients over its documents, and
each update uses another part of the corpus, so that training reads every text once.

Common words are numbers that every task knows. All others share numbers by their last
letters; how often they occur is looked up by a join, as their list grows with the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.text import UPPER, saved

LOWER = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())
#: Units are what a text is made of for the classes: its end, common words, and spellings of all others.
END, COMMON, UNITS = 0, 61_440, 65_536
#: Longer words are never common, which bounds what every task has to know.
LONGEST_COMMON = 64
CLASSES, OWN_CLASS = 64, 24
BUCKETS = 1 << 14
DIRECTIONS = 8
UPDATES = 3
#: Tokens whose classes are computed together.
BATCH = 1 << 13
#: Distinct words after which a task passes its counts on.
HELD_WORDS = 1 << 18
BLOCKS = 16


def tokens(text: str | None) -> list[bytes]:
    """Words without white space, A-Z lower-cased."""
    return (text or "").encode().translate(LOWER).split()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: Counter[bytes] = Counter()

    def counts() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch.column("text"):
            found.update(tokens(text.as_py()))
            found[b""] += 1
            if len(found) > HELD_WORDS:
                yield counts()
                found.clear()
    yield counts()


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over a column ``text``. The empty word stands for the end of each text."""
    return texts.mapInArrow(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _common_words(counts: DataFrame) -> list[bytes]:
    """The most frequent words, in order, and fewer than ``COMMON``."""
    magnitude = F.floor(F.log2("n") * 16)
    words = counts.where(F.octet_length("word").between(1, LONGEST_COMMON)).withColumn("magnitude", magnitude)
    least, taken = None, 0
    for found, size in sorted(words.groupBy("magnitude").count().collect(), reverse=True):
        taken += size
        if taken >= COMMON:
            break
        least = found
    frequent = words.where(F.col("magnitude") >= least).orderBy(F.desc("n"), "word")
    return [bytes(row["word"]) for row in frequent.select("word").collect()]


def _unit(common: dict[bytes, int], word: bytes) -> int:
    return common.get(word) or (COMMON + crc32(word[-3:]) % (UNITS - COMMON) if word else END)


def _unit_counts(common: dict[bytes, int], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, once = np.zeros(UNITS, np.int64), np.zeros(UNITS, np.int64)
    for batch in batches:
        counts = batch.column("n").to_numpy()
        units = np.fromiter((_unit(common, w) for w in batch.column("word").to_pylist()), np.int64, len(counts))
        np.add.at(n, units, counts)
        np.add.at(once, units, counts == 1)
    seen = np.flatnonzero(n)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n[seen]), pa.array(once[seen])], names=["unit", "n", "once"])


def _encode(common: dict[bytes, int], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        units, rare = [], []
        for text in batch.column("text"):
            words = tokens(text.as_py())
            own = np.fromiter(map(common.get, words, repeat(END)), np.uint16, len(words))
            others = np.flatnonzero(own == END).tolist()
            own[others] = [_unit(common, words[i]) for i in others]
            units.append(own.tobytes())
            rare.append(b" ".join([words[i] for i in others]))
        columns = [*(batch.column(c) for c in batch.schema.names if c != "text"), pa.array(units, pa.binary()), pa.array(rare, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=[*(c for c in batch.schema.names if c != "text"), "units", "rare"])


def _sequences(batches: Iterator[pa.RecordBatch], size: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows of about ``size`` tokens together: the rows, all their units with an end after each text, and where each begins."""
    for batch in batches:
        texts = [u + b"\0\0" for u in batch.column("units").to_pylist()]
        sizes = np.array([len(t) // 2 for t in texts])
        groups = np.cumsum(sizes) // size
        cuts = [*np.flatnonzero(np.diff(groups, prepend=-1)), len(texts)]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a), np.frombuffer(b"".join(texts[a:b]), np.uint16), np.cumsum(sizes[a:b]) - sizes[a:b]


def _before(units: np.ndarray) -> np.ndarray:
    """What stands before each unit; ends stay before the first words of a text."""
    return np.append(np.uint16(END), units[:-1])


def _directions() -> np.ndarray:
    return np.random.default_rng(1).standard_normal((2, DIRECTIONS, UNITS)).astype(np.float32)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each unit, the sum of random vectors of its neighbours: units used alike get alike sums."""
    directions, sums = _directions(), np.zeros((2 * DIRECTIONS, UNITS))
    for _, units, _ in _sequences(batches):
        before = _before(units)
        for i in range(DIRECTIONS):
            sums[i] += np.bincount(units, directions[0, i, before], UNITS)
            sums[DIRECTIONS + i] += np.bincount(before, directions[1, i, units], UNITS)
    yield _blocks(sums.T.astype(np.float32))


def _blocks(table: np.ndarray) -> pa.RecordBatch:
    """A table in parts that different tasks can add up."""
    parts = [pa.compress(part.tobytes(), codec="zstd", asbytes=True) for part in np.split(table, BLOCKS)]
    return pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array(parts, pa.binary())], names=["block", "part"])


def _summed(shape: tuple[int, int], kind: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    size = shape[0] // BLOCKS * shape[1] * np.dtype(kind).itemsize
    for batch in batches:
        for block, part in zip(batch.column("block").to_pylist(), batch.column("part")):
            values = np.frombuffer(pa.decompress(part.as_py(), size, codec="zstd", asbytes=True), kind)
            sums[block] = sums[block] + values if block in sums else values.astype(np.float64)
    parts = [pa.compress(s.astype(np.float32).tobytes(), codec="zstd", asbytes=True) for s in sums.values()]
    yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array(parts, pa.binary())], names=["block", "part"])


def _total(parts: DataFrame, shape: tuple[int, int], kind: str) -> np.ndarray:
    """The sum of all tasks' tables. Its size doesn't depend on the corpus.

    Groups of tasks are summed first, so that no task reads what all others have written.
    """
    schema = "block int, part binary"
    grouped = parts.withColumn("group", F.spark_partition_id() % 256).repartition("block", "group").select("block", "part")
    summed = grouped.mapInArrow(partial(_summed, shape, kind), schema)
    total = np.zeros((BLOCKS, shape[0] // BLOCKS, shape[1]), np.float32)
    for row in summed.repartition(BLOCKS, "block").mapInArrow(partial(_summed, shape, "f4"), schema).collect():
        part = pa.decompress(row["part"], total[0].nbytes, codec="zstd", asbytes=True)
        total[row["block"]] = np.frombuffer(part, np.float32).reshape(total.shape[1:])
    return total.reshape(shape)


def word_classes(contexts: np.ndarray, n: np.ndarray) -> np.ndarray:
    """A class for each unit: the most frequent have one of their own, the others are grouped by their neighbours."""
    mean = contexts.sum(axis=0) / max(n.sum(), 1)
    unlike = (contexts + 20 * mean) / (n + 20)[:, None] - mean
    unlike /= np.linalg.norm(unlike, axis=1, keepdims=True) + 1e-3
    by_count = np.argsort(-n, kind="stable")
    classes = np.zeros(UNITS, np.uint8)
    classes[by_count[:OWN_CLASS]] = np.arange(OWN_CLASS)
    rest, groups = by_count[OWN_CLASS:], CLASSES - OWN_CLASS
    points, weights = unlike[rest], np.sqrt(n[rest] + 0.01)
    centres = points[:groups]
    for _ in range(15):
        nearest = np.argmax(points @ centres.T, axis=1)
        centres = np.stack([np.bincount(nearest, weights * column, groups) for column in points.T], axis=1)
        centres /= np.linalg.norm(centres, axis=1, keepdims=True) + 1e-9
    classes[rest] = OWN_CLASS + nearest
    return classes


@dataclass
class Model:
    """All that a task needs to score texts, apart from the counts of rare words."""

    classes: np.ndarray
    bias: np.ndarray
    weights: np.ndarray

    def features(self, units: np.ndarray) -> list[np.ndarray]:
        """Three buckets for each place of some whole texts."""
        first = _before(units)
        second = np.where(first == END, np.uint16(END), _before(first))
        third = np.where(second == END, np.uint16(END), _before(second))
        one, two, three = (self.classes[x].astype(np.uint64) for x in (first, second, third))
        word = np.where(first < 3000, first, 3000 + one)
        keys = [4 * word, 4 * (CLASSES * two + one) + 1, 4 * three + 2]
        return [(k.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(50)).astype(np.int64) % BUCKETS for k in keys]

    def class_odds(self, features: list[np.ndarray]) -> np.ndarray:
        """The probability of every class at each place."""
        odds = self.bias + self.weights[features[0]]
        for feature in features[1:]:
            odds += self.weights[feature]
        odds -= odds.max(axis=1, keepdims=True)
        np.exp(odds, out=odds)
        odds /= odds.sum(axis=1, keepdims=True)
        return odds


def _gradients(model: Model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each class occurs with each feature, and how often the model expects it to.

    The expectation is estimated with one class drawn at each place, from evenly spread numbers.
    """
    found = np.zeros((2, BUCKETS * CLASSES), np.int32)
    for _, units, _ in _sequences(batches):
        features, drawn = model.features(units), np.zeros(len(units), np.int64)
        for at in range(0, len(units), BATCH):
            odds = model.class_odds([f[at : at + BATCH] for f in features])
            places = (np.arange(at, at + len(odds)) * 0.6180339887498949 % 1).astype(np.float32)
            drawn[at : at + BATCH] = (np.cumsum(odds, axis=1) < places[:, None]).sum(axis=1)
        drawn = np.minimum(drawn, CLASSES - 1)
        for feature in features:
            found[0] += np.bincount(feature * CLASSES + model.classes[units], minlength=BUCKETS * CLASSES).astype(np.int32)
            found[1] += np.bincount(feature * CLASSES + drawn, minlength=BUCKETS * CLASSES).astype(np.int32)
    yield _blocks(np.stack(found, axis=1).reshape(BUCKETS, 2 * CLASSES))


def train(encoded: DataFrame, n: np.ndarray) -> Model:
    """Fit the class model to encoded texts. ``n``: how often each unit occurs in them."""
    contexts = _total(encoded.select("units").mapInArrow(_contexts, "block int, part binary"), (UNITS, 2 * DIRECTIONS), "f4")
    classes = word_classes(contexts, n)
    of_class = np.bincount(classes, n, CLASSES) + 0.5
    model = Model(classes, np.log(of_class / of_class.sum()).astype(np.float32), np.zeros((BUCKETS, CLASSES), np.float32))
    for update in range(UPDATES):
        texts = encoded.where(F.pmod(F.xxhash64("row"), F.lit(UPDATES)) == update).select("units")
        gradients = texts.mapInArrow(partial(_gradients, model), "block int, part binary")
        seen, expected = np.moveaxis(_total(gradients, (BUCKETS, 2 * CLASSES), "i4").reshape(BUCKETS, CLASSES, 2), 2, 0)
        # The difference of the two is the gradient; on a log scale, rare and frequent classes move alike.
        model.weights += 0.5 * np.log((seen + 1) / (expected + 1))
    return model


def _score(model: Model, shares: np.ndarray, base: np.ndarray, known: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, units, begins in _sequences(batches):
        features, scores = model.features(units), shares[units]
        for at in range(0, len(units), BATCH):
            odds = model.class_odds([f[at : at + BATCH] for f in features])
            scores[at : at + BATCH] += np.log10(odds[np.arange(len(odds)), model.classes[units[at : at + BATCH]]] + 1e-30)
        sums = [np.add.reduceat(x, begins) for x in (scores, base[units], known[units].astype(np.int64))]
        n_tokens = np.diff(np.append(begins, len(units)))
        given = [c for c in rows.schema.names if c != "units"]
        columns = [*(rows.column(c) for c in given), pa.array(n_tokens), *map(pa.array, sums)]
        yield pa.RecordBatch.from_arrays(columns, names=[*given, "n_tokens", "common_score", "common_base", "common_known"])


def _rare_words(classes: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each different rare word of a text."""
    for batch in batches:
        of, words, times = [], [], []

        def found() -> pa.RecordBatch:
            kinds = classes[[_unit({}, w) for w in words]] if words else []
            columns = [pa.array(of, pa.int64()), pa.array(words, pa.binary()), pa.array(times, pa.int32()), pa.array(kinds, pa.int32())]
            return pa.RecordBatch.from_arrays(columns, names=["row", "word", "times", "class"])

        for row, rare in zip(batch.column("row").to_pylist(), batch.column("rare")):
            own = Counter(rare.as_py().split())
            of += [row] * len(own)
            words += own
            times += own.values()
            if len(words) > 100_000:
                yield found()
                of, words, times = [], [], []
        yield found()


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", held_out_col: str = "held_out") -> DataFrame:
    """Log10 probability of every whole text, by a model that learns from those not held out.

    Tokens are words without white space, A-Z lower-cased, and one end for each text. Words that
    the training texts lack are one event in the base, and one for each class of words in the model.

    Returns one row for each given row: ``id_col``, ``held_out_col``, ``n_tokens``, ``n_known`` (tokens that the
    training texts have), ``train_tokens``, ``base_score`` (by counts of single tokens, to each of which 0.1 is
    added) and ``score`` (by the model). A null text is empty and has its end only; a null in
    ``held_out_col`` counts as held out; rows that repeat are texts each; other columns are ignored.
    Without any training text, scores say nothing but are still numbers. An empty table gives no rows.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.coalesce(F.col(held_out_col), F.lit(True)).alias("held_out"),
        F.col(text_col).cast("string").alias("text"),
    )
    counts = saved(word_counts(texts.where("not held_out").select("text")))
    n_all, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = {word: i for i, word in enumerate(_common_words(counts), 1)}
    by_unit = counts.mapInArrow(partial(_unit_counts, common), "unit long, n long, once long")
    n, once = np.zeros(UNITS), np.zeros(UNITS)
    for unit, *found in by_unit.groupBy("unit").agg(F.sum("n"), F.sum("once")).collect():
        n[unit], once[unit] = found

    id_type = docs.schema[id_col].dataType.simpleString()
    given = f"row long, id {id_type}, held_out boolean"
    encoded = saved(texts.mapInArrow(partial(_encode, common), f"{given}, units binary, rare binary"))
    model = train(encoded.where("not held_out"), n)

    # Of a class's words, as many are new as occur once.
    of_class = np.bincount(model.classes, n, CLASSES)
    new = (np.bincount(model.classes, once, CLASSES) + 0.5) / (of_class + 1)
    is_common, known = np.arange(UNITS) < COMMON, (np.arange(UNITS) < COMMON) & (n > 0)
    old_share = np.log10((1 - new) / np.maximum(of_class, 1))
    shares = np.where(known, np.log10(np.maximum(n, 1)) + old_share[model.classes], np.log10(new)[model.classes])
    least = n_all + 0.1 * (n_words + 1)
    base = np.where(is_common, np.log10((n + 0.1) / least), 0)
    scoring = partial(_score, model, np.where(is_common, shares, 0), base, known)
    sums = "n_tokens long, common_score double, common_base double, common_known long"
    scored = encoded.select("row", "id", "held_out", "units").mapInArrow(scoring, f"{given}, {sums}")

    def by_class(values: np.ndarray) -> F.Column:
        return F.get(F.array(*(F.lit(float(v)) for v in values)), F.col("class"))

    rare = encoded.select("row", "rare").mapInArrow(partial(_rare_words, model.classes), "row long, word binary, times int, class int")
    share = F.when(F.col("n").isNull(), by_class(np.log10(new))).otherwise(F.log10("n") + by_class(old_share))
    rare = (
        rare.join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.col("times") * share).alias("rare_score"),
            F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 0.1) / F.lit(float(least)))).alias("rare_base"),
            F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("rare_known"),
        )
    )
    added = {name: F.col(f"common_{name}") + F.coalesce(f"rare_{name}", F.lit(0)) for name in ("known", "base", "score")}
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        F.col("held_out").alias(held_out_col),
        "n_tokens",
        added["known"].cast("long").alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        added["base"].alias("base_score"),
        added["score"].alias("score"),
    )

"""Remove byte strings that an earlier document already has, with sorted suffixes.

Every window of ``length`` bytes has an anchor: the 24 bytes in it with the smallest
hash. Equal windows have equal anchors, so only suffixes that start at anchors need
sorting, and of those only the ones whose anchor occurs in a second document.

Tasks sort their suffixes and exchange them as front-coded runs: each suffix says how
many bytes it shares with the one before and carries the rest. Runs are merged by a loser
tree that remembers those shared lengths and compares bytes only beyond them. Suffixes of
one anchor come out together, and their windows are compared whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.text import saved

ANCHOR = 24
#: Documents are hashed together in chunks of about this many bytes.
CHUNK = 1 << 17
ODD = np.uint64(0x9E3779B97F4A7C15)
#: Places in a text have fewer bits than this.
MARK = 32
RUN = "bucket int, shared binary, rest_sizes binary, rest binary, left_sizes binary, left binary, docs binary, starts binary, ends binary"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 24 bytes from each position on."""
    h, sizes = _mix((data.astype(np.uint64) + np.uint64(1)) * ODD), {}
    for size in (1, 2, 4, 8):
        sizes[2 * size] = h = h[:-size] * (ODD + np.uint64(4 * size)) + h[size:]
    return _mix(sizes[16][:-8] * (ODD + np.uint64(64)) + sizes[8][16:])


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """The anchors of all windows of some texts, one entry for each run of windows that share one.

    Returns arrays: the text's number, the anchor's hash and position, and the first and
    last window's start, all positions within the text.
    """
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if len(data) < length:
        return (np.zeros(0, np.int64), np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    hashes = anchor_hashes(data)
    # The position in the low half makes the leftmost of equal hashes the smallest.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    covered, wanted = 1, length - ANCHOR + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    of = np.repeat(np.arange(len(texts)), sizes)[: len(at)]
    inside = np.flatnonzero(np.arange(len(at)) + length <= (begins + sizes)[of])
    if not len(inside):
        return (np.zeros(0, np.int64), np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    new = np.flatnonzero((np.diff(at[inside], prepend=-1) != 0) | (np.diff(of[inside], prepend=-1) != 0))
    first, last = inside[new], inside[np.append(new[1:], len(inside)) - 1]
    of, at = of[first], at[first]
    return of, hashes[at], at - begins[of], first - begins[of], last - begins[of]


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """Rows of the batches in groups of about ``CHUNK`` bytes of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        for _, rows in groupby(range(len(sizes)), (np.cumsum(sizes) // CHUNK).__getitem__):
            rows = list(rows)
            yield batch.slice(rows[0], len(rows)).to_pydict()


def _anchor_rows(length: int, buckets: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, docs = [], []

        def packed() -> pa.RecordBatch:
            all_keys, all_docs = np.concatenate(keys), np.concatenate(docs)
            # The bucket in the high half, the number within it in the low half.
            all_keys = (all_keys % np.uint64(buckets)) << np.uint64(32) | all_keys // np.uint64(buckets)
            order = np.argsort(all_keys)
            all_keys, all_docs = all_keys[order], all_docs[order]
            new = np.flatnonzero(np.diff(all_keys, prepend=~all_keys[:1]))
            least, most = np.minimum.reduceat(all_docs, new), np.maximum.reduceat(all_docs, new)
            # Documents that share an anchor here know it already, and needn't meet in one place. The first one tells the others.
            known = np.repeat(most > least, np.diff(np.append(new, len(order))))
            known_keys, known_docs = all_keys[known], all_docs[known]
            told_keys = all_keys[new]
            # Sorted by document, its number compresses to almost nothing.
            by_doc = np.argsort(least)
            bucket = (told_keys[by_doc] >> np.uint64(32)).astype(np.uint16 if buckets <= 1 << 16 else np.uint32)
            in_bucket = np.argsort(bucket, kind="stable")
            by_doc, bucket = by_doc[in_bucket], bucket[in_bucket].astype(np.int32)
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
            parts = min(buckets, 1 + len(known_docs) // 10_000)
            order = np.argsort(known_docs)
            keys_of = np.split(told_keys[by_doc].astype(np.uint32), cuts[1:]) + np.array_split(known_keys[order].astype(np.uint32), parts)
            docs_of = np.split(least[by_doc], cuts[1:]) + np.array_split(known_docs[order], parts)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(bucket[cuts].tolist() + list(range(parts)), pa.int32()),
                    pa.array([False] * len(cuts) + [True] * parts),
                    pa.array([x.tobytes() for x in keys_of]),
                    pa.array([x.tobytes() for x in docs_of]),
                ],
                names=["bucket", "known", "keys", "docs"],
            )

        for rows in _chunks(batches):
            of, hashes, *_ = anchors([t or b"" for t in rows["text"]], length)
            keys.append(hashes % np.uint64(buckets << 32))
            docs.append(np.array(rows["id"], dtype=np.int64)[of])
            if sum(map(len, keys)) > 1 << 21:
                yield packed()
                keys.clear(), docs.clear()
        if sum(map(len, keys)):
            yield packed()

    return find


def _shared(parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors that two documents or more have, in one row for each part of the documents.

    A bucket's keys are 32-bit numbers. Two anchors of one number only make more suffixes to sort.
    """
    got = [b for b in batches if b.num_rows]
    if not got:
        return

    def column(name: str, kind: type, known: bool) -> np.ndarray:
        return np.frombuffer(b"".join(r[name] for b in got for r in b.to_pylist() if r["known"] == known), dtype=kind)

    buckets = np.concatenate([np.repeat(r["bucket"], len(r["keys"]) // 4) for b in got for r in b.to_pylist() if not r["known"]] or [[]])
    keys = column("keys", np.uint32, False) | (buckets.astype(np.uint64) << np.uint64(32))
    docs = column("docs", np.int64, False)
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    new_key = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
    sizes = np.diff(np.append(new_key, len(keys)))
    many = np.repeat(docs[new_key] != docs[new_key + sizes - 1], sizes)
    keys = np.append(keys[many].astype(np.uint32), column("keys", np.uint32, True))
    docs = np.append(docs[many], column("docs", np.int64, True))
    if not len(docs):
        return
    part = (_mix(docs.astype(np.uint64) * ODD) % np.uint64(parts)).astype(np.int32)
    order = np.lexsort((docs, part))
    keys, docs, part = keys[order], docs[order], part[order]
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    yield pa.RecordBatch.from_arrays(
        [pa.array(part[cuts]), *(pa.array([x.tobytes() for x in np.split(column, cuts[1:])]) for column in (docs, keys))],
        names=["part", "docs", "keys"],
    )


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document of these parts, with all its shared anchors."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    docs = np.frombuffer(b"".join(row["docs"] for row in rows), np.int64)
    keys = np.frombuffer(b"".join(row["keys"] for row in rows), np.uint32)
    order = np.argsort(docs)
    docs, keys = docs[order], keys[order]
    new = np.ones(len(docs), bool)
    new[1:] = docs[1:] != docs[:-1]
    cuts = np.append(np.flatnonzero(new), len(docs))
    for at in range(0, len(cuts) - 1, 10_000):
        own = cuts[at : at + 10_001]
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs[own[:-1]]), pa.array([keys[a:b].tobytes() for a, b in zip(own, own[1:])], pa.binary())],
            names=["id", "keys"],
        )


def front_code(strings: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, bytes]:
    """For sorted strings: how many bytes each shares with the one before, and the rest of all of them.

    ``strings`` has a row of bytes for each, filled up with zeros beyond its size.
    """
    differ = np.ones(strings.shape, bool)
    differ[1:] = strings[1:] != strings[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), strings.shape[1])
    shared = np.minimum(np.minimum(shared, sizes), np.append(0, sizes[:-1]))
    return shared, _bytes_between(strings, shared, sizes)


def _bytes_between(strings: np.ndarray, begin: np.ndarray | int, end: np.ndarray) -> bytes:
    column = np.arange(strings.shape[1])
    return strings[(column >= np.reshape(begin, (-1, 1))) & (column < end[:, None])].tobytes()


def _cut_out(data: np.ndarray, begin: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """Strings of ``data`` as rows of whole 8-byte words, filled up with zeros."""
    column = np.arange(-(-width // 8) * 8)
    rows = data[np.minimum(begin[:, None] + column, len(data) - 1)]
    rows[column >= sizes[:, None]] = 0
    return rows


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes are known to be equal."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[known:size]) ^ int.from_bytes(b[known:size])
    return size - (differ.bit_length() + 7) // 8


def common_suffix(a: bytes, b: bytes) -> int:
    """Length of the common end of two strings."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[len(a) - size :], "little") ^ int.from_bytes(b[len(b) - size :], "little")
    return size - (differ.bit_length() + 7) // 8


def merge_runs(runs: list[Iterator[tuple[int, bytes, tuple]]]) -> Iterator[tuple[int, bytes, tuple]]:
    """Merge sorted runs of ``(shared with the one before, string, payload)`` with a loser tree.

    Yields the same triples for the merged order. Each waiting string knows how much it
    shares with the last one that went out. Of two strings, the one that shares more is
    smaller; only if both share the same are they compared, from there on.
    """
    size = 1 << max(1, (len(runs) - 1).bit_length())
    heads: list = [next(run, None) for run in runs] + [None] * (size - len(runs))
    shared = [0] * size
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """The winner and the loser, which then knows what it shares with the winner."""
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        x, y = heads[a][1], heads[b][1]
        n = common_prefix(x, y, shared[a])
        if x[n : n + 1] <= y[n : n + 1]:
            shared[b] = n
            return a, b
        shared[a] = n
        return b, a

    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1]
    while heads[winner] is not None:
        yield shared[winner], heads[winner][1], heads[winner][2]
        heads[winner] = next(runs[winner], None)
        shared[winner] = heads[winner][0] if heads[winner] else 0
        node = (winner + size) >> 1
        while node:
            winner, losers[node] = play(winner, losers[node])
            node >>= 1


def _sorted_runs(bucket, suffixes, sizes, left, left_sizes, docs, starts, buckets: int) -> pa.RecordBatch:
    """One front-coded run of suffixes for each bucket, and the spans that can be settled here."""
    words = [*suffixes.view(">u8").T, sizes, *left.view(">u8").T, left_sizes, docs, starts]
    order = np.lexsort([w.astype(w.dtype.newbyteorder("="), copy=False) for w in reversed([bucket, *words])])
    bucket, suffixes, sizes, left, left_sizes, docs, starts = (
        x[order] for x in (bucket, suffixes, sizes, left, left_sizes, docs, starts)
    )
    new = np.ones(len(order), bool)
    new[1:] = (suffixes[1:] != suffixes[:-1]).any(axis=1) | (left[1:] != left[:-1]).any(axis=1)
    new[1:] |= (np.diff(sizes) != 0) | (np.diff(left_sizes) != 0) | (np.diff(bucket) != 0)
    # If a smaller document here has all of it, nobody else needs to be asked.
    settled = docs != docs[np.flatnonzero(new)][np.cumsum(new) - 1]
    spans = merged_spans(docs[settled], starts[settled], (starts + left_sizes + sizes)[settled])
    bucket, suffixes, sizes, left, left_sizes, docs, starts = (
        x[~settled] for x in (bucket, suffixes, sizes, left, left_sizes, docs, starts)
    )
    rows = []
    cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
    for a, b in zip(cuts, cuts[1:]):
        shared, rest = front_code(suffixes[a:b], sizes[a:b])
        lefts = _bytes_between(left[a:b], 0, left_sizes[a:b])
        numbers = [x.astype(np.uint8).tobytes() for x in (shared, sizes[a:b] - shared, left_sizes[a:b])]
        places = docs[a:b].tobytes(), starts[a:b].tobytes()
        rows.append((int(bucket[a]), numbers[0], numbers[1], _packed(rest), numbers[2], _packed(lefts), *places, b""))
    for number, at in enumerate(range(0, len(spans[0]), 10_000)):
        own, begin, end = (x[at : at + 10_000] for x in spans)
        places = own.tobytes(), begin.tobytes(), end.tobytes()
        rows.append((number % buckets, *[b""] * 5, *places))
    names = [field.split()[0] for field in RUN.split(", ")]
    columns = list(zip(*rows))
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])], names=names)


def _packed(data: bytes) -> bytes:
    """Text for the exchange, in less room than the shuffle's own fast compression gives."""
    return pa.compress(data, codec="zstd", asbytes=True)


def merged_spans(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join spans of one document that touch. Of two spans of a document, the later must not end first."""
    order = np.lexsort((starts, docs))
    docs, starts, ends = docs[order], starts[order], ends[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (starts[1:] > ends[:-1])
    first = np.flatnonzero(new)
    return docs[first], starts[first], ends[np.append(first[1:], len(docs))[: len(first)] - 1]


def _suffix_runs(length: int, buckets: int):
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, ...]] = []

        def runs() -> pa.RecordBatch:
            return _sorted_runs(*map(np.concatenate, zip(*found)), buckets)

        for rows in _chunks(batches):
            texts = [t or b"" for t in rows["text"]]
            of, hashes, at, first, last = anchors(texts, length)
            wanted = [np.frombuffer(keys, dtype=np.uint32).astype(np.uint64) for keys in rows["keys"]]
            numbers = hashes % np.uint64(buckets << 32) // np.uint64(buckets)
            salts = np.arange(1, len(texts) + 1, dtype=np.uint64) * ODD  # tell the texts of a chunk apart
            pairs = _mix(np.concatenate(wanted) + np.repeat(salts, [len(own) for own in wanted]))
            take = np.isin(_mix(numbers + salts[of]), pairs)
            if not take.any():
                continue
            of, hashes, at, first, last = (x[take] for x in (of, hashes, at, first, last))
            data = np.frombuffer(b"".join(texts), dtype=np.uint8)
            sizes = np.array([len(t) for t in texts])
            begin = (np.cumsum(sizes) - sizes)[of]
            sizes, left_sizes = last + length - at, at - first
            suffixes = _cut_out(data, begin + at, sizes, length)
            left = _cut_out(data, begin + first, left_sizes, length - ANCHOR)
            bucket = (hashes % np.uint64(buckets)).astype(np.int64)
            # The mark in the high half keeps the places of texts with one id apart.
            first = first + (np.array(rows["mark"], np.int64)[of] << MARK)
            found.append((bucket, suffixes, sizes, left, left_sizes, np.array(rows["id"], np.int64)[of], first))
            if sum(len(x[0]) for x in found) > 1 << 19:
                yield runs()
                found.clear()
        if found:
            yield runs()

    return sort


def _read_run(row: dict) -> Iterator[tuple[int, bytes, tuple]]:
    """Decode a front-coded run."""
    docs, starts = np.frombuffer(row["docs"], np.int64).tolist(), np.frombuffer(row["starts"], np.int64).tolist()
    rests, lefts = (
        pa.decompress(row[c], sum(row[f"{c}_sizes"]), codec="zstd", asbytes=True) for c in ("rest", "left")
    )
    suffix, r, s = b"", 0, 0
    for shared, n, m, doc, start in zip(row["shared"], row["rest_sizes"], row["left_sizes"], docs, starts):
        suffix = suffix[:shared] + rests[r : r + n]
        yield shared, suffix, (lefts[s : s + m], doc, start)
        r, s = r + n, s + m


def _repeats(length: int):
    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, docs, starts, ends = [], [], [], []
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["ends"]:
                settled = [np.frombuffer(row[c], np.int64) for c in ("docs", "starts", "ends")]
                yield pa.RecordBatch.from_arrays([*map(pa.array, settled)], names=["id", "start", "end"])
            else:
                runs.append(_read_run(row))

        def settle(group: list[tuple[bytes, bytes, int, int]]) -> None:
            """Find windows that a smaller document has too, among the surroundings of one anchor."""
            if len(group) == 2:
                (left, suffix, doc, start), (other_left, other_suffix, other, other_start) = group
                if doc != other:
                    # Both windows hold the anchor, so all that they can share lies around it.
                    before, after = common_suffix(left, other_left), common_prefix(suffix, other_suffix, ANCHOR)
                    if before + after >= length:
                        at = start + len(left) if doc > other else other_start + len(other_left)
                        docs.append(max(doc, other)), starts.append(at - before), ends.append(at + after)
                return
            if all(doc == group[0][2] for _, _, doc, _ in group):
                return
            contexts = [left + suffix for left, suffix, _, _ in group]
            owner: dict[bytes, int] = {}
            for context, (_, _, doc, _) in zip(contexts, group):
                if owner.get(context, doc) >= doc:
                    owner[context] = doc
            first: dict[bytes, int] = {}
            if len(owner) > 1:
                for context, doc in owner.items():
                    for i in range(len(context) - length + 1):
                        window = context[i : i + length]
                        if first.get(window, doc) >= doc:
                            first[window] = doc
            for context, (_, _, doc, start) in zip(contexts, group):
                if doc > owner[context]:  # the owner has every window of it
                    docs.append(doc), starts.append(start), ends.append(start + len(context))
                elif first:
                    old = [i for i in range(len(context) - length + 1) if first[context[i : i + length]] < doc]
                    for _, run in groupby(enumerate(old), lambda x: x[1] - x[0]):
                        run = [i for _, i in run]
                        docs.append(doc), starts.append(start + run[0]), ends.append(start + run[-1] + length)

        def spans() -> pa.RecordBatch:
            columns = [pa.array(x, pa.int64()) for x in (docs, starts, ends)]
            docs.clear(), starts.clear(), ends.clear()
            return pa.RecordBatch.from_arrays(columns, names=["id", "start", "end"])

        group = []
        for shared, suffix, (left, doc, start) in merge_runs(runs) if runs else ():
            if shared < ANCHOR:
                settle(group)
                group = []
                if len(docs) > 50_000:
                    yield spans()
            group.append((left, suffix, doc, start))
        settle(group)
        yield spans()

    return resolve


def _remover(length: int, with_kept: bool):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = []
            columns = (batch.column(c).to_pylist() for c in ("id", "text", "mark", "copied", "spans"))
            for id_, text, mark, copied, spans in zip(*columns):
                own = sorted((s["start"] - (mark << MARK), s["end"] - (mark << MARK)) for s in spans or () if s["start"] >> MARK == mark)
                if copied and len(text) >= length:
                    own = [(0, len(text))]
                parts, done, n_spans = [], 0, 0
                for start, end in own:
                    if start > done or not n_spans:
                        parts.append(text[done:start])
                        n_spans += 1
                    done = max(done, end)
                kept = b"".join([*parts, text[done:]])
                rows.append((id_, len(text), len(text) - len(kept), n_spans, sha256(kept).hexdigest(), kept if with_kept else None))
            kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            names = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return remove


def _repeated_rows(texts: DataFrame) -> DataFrame:
    """``id, copies, digests``: ids whose text an earlier id has as a whole, and ids that have several texts.

    ``copies`` are the digests of the copied texts, ``digests`` all of an id with several.
    """
    hashed = saved(texts.select("id", F.sha2("text", 256).alias("digest")).distinct())
    first = hashed.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("ids")).where("ids > 1")
    copies = hashed.join(first, "digest").where("id > first").select("id", F.col("digest").alias("copy"), F.lit(None).cast("string").alias("digest"))
    several = hashed.groupBy("id").count().where("count > 1").select("id")
    several = hashed.join(several, "id").select("id", F.lit(None).cast("string").alias("copy"), "digest")
    return copies.union(several).groupBy("id").agg(F.collect_set("copy").alias("copies"), F.sort_array(F.collect_set("digest")).alias("digests"))


def remove_repeats(
    docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text", with_kept: bool = True
) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that starts in a document with a smaller id too.

    Texts are UTF-8 bytes; strings are looked for in the input, not in what is left.
    Returns ``id_col, n_bytes, n_removed, n_spans`` (removed runs), ``kept_sha256`` and
    ``kept`` (the remaining bytes; null without ``with_kept``). Null texts are empty. Repeated strings within one
    document stay, as do those of rows that repeat an id: each such row loses only what smaller ids have. A row
    with a null id comes before and after no other: it stays whole, and nothing is cut because of it. An empty
    table gives no rows, and other columns are ignored. ``length`` is 32 to 128.

    Texts are shuffled once, by id, and all steps read that shuffle. Texts that an earlier
    document has as a whole need no comparison, and take no part in it.
    """
    if not 32 <= length <= 128:
        raise ValueError("length must be 32 to 128")
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.encode(F.coalesce(text_col, F.lit("")), "UTF-8").alias("text"))
    texts = given.where("id is not null")
    repeated = saved(_repeated_rows(texts))
    digest = F.sha2("text", 256)
    marked = texts.join(repeated.hint("shuffle_hash"), "id", "left").select(
        "id",
        "text",
        F.when(F.size("digests") > 0, F.array_position("digests", digest)).otherwise(0).cast("long").alias("mark"),
        F.when(F.size("copies") > 0, F.array_contains("copies", digest)).otherwise(False).alias("copied"),
    )
    compared = marked.where("not copied").drop("copied")
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = compared.select("id", "text").mapInArrow(_anchor_rows(length, buckets), "bucket int, known boolean, keys binary, docs binary")
    shared = found.repartition("bucket").mapInArrow(partial(_shared, buckets), "part int, docs binary, keys binary")
    wanted = shared.repartition("part").mapInArrow(_by_document, "id long, keys binary")
    runs = compared.join(wanted.hint("shuffle_hash"), "id").mapInArrow(_suffix_runs(length, buckets), RUN)
    spans = runs.repartition("bucket").mapInArrow(_repeats(length), "id long, start long, end long")
    spans = spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    nobody = given.where("id is null").selectExpr("*", "0L as mark", "false as copied", "array(struct(0L as start, 0L as end)) as spans")
    result = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    cut = marked.join(spans.hint("shuffle_hash"), "id", "left").mapInArrow(_remover(length, with_kept), result)
    whole = nobody.withColumn("spans", F.expr("filter(spans, s -> false)")).mapInArrow(_remover(length, with_kept), result)
    return cut.union(whole).withColumnRenamed("id", id_col)

"""Find licence notices in texts, also when some of their words were changed.

Fingerprints of the notices form an inverted index: of all runs of two words, the one with
the smallest hash in every window. The window is as long as the run of words that a place
keeps unchanged, so every place meets the index. The text is then aligned with the notice
around the meeting points, as far as a place can reach from there, which gives the matched
share of the notice and its place in the text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.decontamination import MAP_BITS, WORD, ShingleHasher, missable

def least_points(size: int, least: int) -> int:
    """Points from which a place must have a pair of matched neighbours; 1 if no number ensures that.

    Matches that all stand alone are parted by missing words, of which there are at most
    ``size - least``, or by added ones, which cost a point each.
    """
    return size - least + 2 if size - least + 2 <= least else 1


def unbroken(size: int, least: int) -> int:
    """Words of the notice that a place keeps in a row, if it differs in no more spots than words may be missing."""
    return -(-least // (size - least + 1))


def winnow(slots: np.ndarray, window: int) -> np.ndarray:
    """Where the smallest hash of every ``window`` neighbours lies; of equal ones, the first."""
    return np.unique(np.lib.stride_tricks.sliding_window_view(slots, window).argmin(axis=1) + np.arange(len(slots) - window + 1))


def align(notice: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Places of ``text`` that match ``least`` words of the notice or more, none overlapping.

    Both are word hashes. These are the best local alignments: a match gives one point, an
    added word costs one, and the points never fall to zero on the way. Changed and missing
    words only lack their match. A place needs :func:`least_points`.
    Places with more points go first. Returns matched words, first and last word of each.
    """
    size = len(text)
    # One number holds points, matches and how early the first word is, in this order of weight.
    early_bits, match_bits = size.bit_length(), len(notice).bit_length()
    match, point = 1 << early_bits, 1 << (early_bits + match_bits)
    early, slope = size - np.arange(size), np.arange(size) * point
    above, best = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
    for i, word in enumerate(notice):
        before = np.concatenate(([0], above[:-1]))
        here = np.where(text == word, np.where(before > 0, before, early) + point + match, before)
        here = np.maximum(here, above)
        here = np.maximum.accumulate(here + slope) - slope
        above = np.where(here >= point, here, 0)
        if i + 1 >= least:
            enough = (above % point >= least * match) & (above >= least_points(len(notice), least) * point)
            best = np.maximum(best, np.where(enough, above, 0))
    places, free = [], np.ones(size, dtype=bool)
    ends = np.flatnonzero(best)
    for last in ends[np.argsort(-best[ends], kind="stable")].tolist():
        first = size - int(best[last]) % match
        if free[first : last + 1].all():
            free[first : last + 1] = False
            places.append((int(best[last]) % point // match, first, last))
    return places


def joined(stretches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The stretches in order, those that overlap as one."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted(stretches):
        if out and begin < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def license_notices(
    docs: DataFrame,
    notices: Mapping[str, str],
    least_coverage: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every place where a text holds a notice.

    A place has ``least_coverage`` of the notice's words, in their order, and somewhere as many
    of them in a row as :func:`unbroken` says.

    Returns ``id_col, license, coverage`` (matched share of the notice's words), ``start``
    and ``end`` (characters of the text, end exclusive). Words are runs of letters, digits
    and underscores in any case. Null and empty texts hold none, notices without words are in no text.
    A notice that occurs twice gives two rows, as do repeated input rows. ``notices`` are
    given in the program and go to every task.
    """
    hasher, index, hashes_of, kinds_of, least_of, runs_of = ShingleHasher(), defaultdict(list), {}, {}, {}, {}
    for name, text in notices.items():
        words, hashes = hasher.words(text)
        hashes_of[name], kinds_of[name] = hashes, frozenset(words)
        least_of[name] = max(1, len(words) - missable(len(words), least_coverage))
        if not words:
            continue
        in_a_row = unbroken(len(words), least_of[name])
        runs_of[name] = in_a_row, hasher.shingles(hashes, in_a_row)
        run = min(2, in_a_row)
        slots = hasher.shingles(hashes, run)
        for at in winnow(slots, in_a_row - run + 1).tolist():
            index[run, int(slots[at])].append((name, at))
    known = np.zeros(MAP_BITS >> 6, dtype=bool)  # a quick look before the index
    known[[slot >> 6 for _, slot in index]] = True
    index, runs = dict(index), sorted({run for run, _ in index})

    def places(text: str | None, hasher: ShingleHasher) -> Iterator[tuple[str, float, int, int]]:
        words, hashes = hasher.words(text)
        met = defaultdict(list)
        for run in runs:
            slots = hasher.shingles(hashes, run)
            near = np.flatnonzero(known[slots >> np.uint64(6)])
            for i, slot in zip(near.tolist(), slots[near].tolist()):
                for name, at in index.get((run, slot), ()):
                    met[name].append((i, at))
        kinds, spans = set(words) if met else set(), None
        for name, hits in met.items():
            notice, own, least = hashes_of[name], kinds_of[name], least_of[name]
            fewest = len(own) - (len(notice) - least)  # different words that a place has at least
            if len(own & kinds) < fewest:
                continue
            # On either side of a hit, a place has fewer added words than matched ones.
            around = {(max(0, i - 2 * at), min(len(words), i + 2 * (len(notice) - at))) for i, at in hits}
            open_ = joined([(a, b) for a, b in around if len(own.intersection(words[a:b])) >= fewest])
            while open_:
                begin, end = open_.pop()
                found = align(notice, hashes[begin:end], least)
                spans = spans or [m.span() for m in WORD.finditer(text)]
                in_a_row, own_runs = runs_of[name]
                for matches, first, last in found:
                    if not np.isin(hasher.shingles(hashes[begin + first : begin + last + 1], in_a_row), own_runs).any():
                        continue
                    yield name, matches / len(notice), spans[begin + first][0], spans[begin + last][1]
                if found:  # what lies between them may hold places that overlapped a better one
                    taken = sorted((begin + first, begin + last + 1) for _, first, last in found)
                    gaps = zip([begin, *(b for _, b in taken)], [*(a for a, _ in taken), end])
                    open_ += [(a, b) for a, b in gaps if b - a >= least and len(own.intersection(words[a:b])) >= fewest]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = ShingleHasher()
        for batch in batches:
            rows = [(id_, *place) for id_, text in zip(batch["id"], batch["text"]) for place in places(text, own)]
            yield pd.DataFrame(rows, columns=["id", "license", "coverage", "start", "end"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = rows.select("id", F.lit("").alias("license"), F.lit(0.0).alias("coverage"), F.lit(0).alias("start"), F.lit(0).alias("end")).schema
    return rows.mapInPandas(find, schema).withColumnRenamed("id", id_col)

"""Group spelling variants of the words in a corpus, with asymmetric chunks.

One edit changes only one half of a word. So a word gives its two halves as chunks, and
every word that it could be turned into gives its own pieces of that size, at the chunk's
place or one further. Equal pieces make candidates, which are then compared whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.text import saved

#: For each Latin-1 byte: the letter in lower case (only A-Z change), or a space for what isn't in A-Z, a-z, U+00C0 to U+00FF.
LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
#: A task passes its counts on when it has seen this many different words.
HELD_WORDS = 1 << 18
#: A group of words with an equal piece is split further when it has more members.
BUSY = 100


def letter_runs(text: str | None) -> list[bytes]:
    """The maximal runs of letters in lower case, in Latin-1."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: Counter[bytes] = Counter()

    def counts() -> pa.RecordBatch:
        words = pa.array([w.decode("latin-1") for w in found], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(found.values(), pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            found.update(letter_runs(text.as_py()))
            if len(found) > HELD_WORDS:
                yield counts()
                found.clear()
    yield counts()


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n``: how often each run of letters occurs in the whole texts. Null texts have none."""
    return docs.select(text_col).mapInArrow(_counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _pieces(rows: DataFrame) -> DataFrame:
    """Add the piece that a row's word keeps if an edit falls between its first ``head`` and last ``tail`` characters."""
    return rows.withColumn("piece", F.concat(F.expr("left(word, head)"), F.lit(" "), F.expr("right(word, tail)")))


def _halved(rows: DataFrame) -> DataFrame:
    """Two rows for each: the edit falls in the second half of the open part, or in the first."""
    middle = "head + (size - head - tail) div 2"
    kept = F.expr(f"array(struct({middle} as head, tail), struct(head, size - ({middle}) as tail))")
    return _pieces(rows.withColumn("kept", F.explode(kept)).select("word", "n", "size", "kept.*"))


def near_words(words: DataFrame, busy: int = BUSY) -> DataFrame:
    """All pairs of distinct words that differ by one inserted, deleted or replaced character.

    ``words`` has ``word`` (distinct, not null) and ``n``. Returns ``word, n, near, near_n``, each pair in
    both directions. If more than ``busy`` words share a piece, the part that the edit may
    have changed is halved again, so that no group is paired off whole.
    """
    key = ["size", "head", "tail", "piece"]
    # ``size``: length of the word that gives chunks. The other one is as long, or longer by one.
    sizes = F.explode(F.expr("array(char_length(word), char_length(word) - 1)"))
    rows = words.select("word", "n", sizes.alias("size")).where("size > 0").selectExpr("*", "0 as head", "0 as tail")
    pairs = None
    while True:
        rows = saved(_halved(rows))
        # Groups that differ in one place only can't be split, and their members are near each other.
        groups = rows.where("size - head - tail > 1").groupBy(key).count().where(F.col("count") > busy).drop("count")
        groups = saved(groups)
        calm = rows.join(groups, key, "left_anti")
        chunks = calm.where("char_length(word) = size")
        others = calm.select(*key, F.col("word").alias("near"), F.col("n").alias("near_n"))
        found = chunks.join(others, key).where("char_length(near) > size or near > word")
        found = found.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")
        pairs = found if pairs is None else pairs.union(found)
        if groups.isEmpty():
            break
        rows = rows.join(groups, key, "left_semi")
    pairs = pairs.distinct()
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: follow forms to the last one. Each pass doubles the steps taken."""
    reach = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = reach.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(reach.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if moved.where("next is not null").isEmpty():
            return moved.drop("next")
        reach = moved.drop("next")


def spelling_variants(
    docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3, times: float = 2.0, busy: int = BUSY
) -> DataFrame:
    """Tell for each word of a corpus which more frequent spelling it is a variant of.

    Words are the runs of letters (A-Z, a-z, U+00C0 to U+00FF; A-Z lower-cased) with at least
    ``min_length`` characters and ``min_count`` occurrences. Returns one row for each:
    ``word``; ``form``, the most frequent word one edit away (the first in code-point order
    if several are), or null if it isn't ``times`` as frequent; ``root``, reached by following
    forms to the last (the word itself if it has none); ``n``; ``n_near``, the number of words
    one edit away; ``form_n``. Null and empty texts have no words, repeated rows count each, an empty
    table gives no rows, and other columns are ignored.
    """
    words = saved(word_counts(docs, text_col).where((F.char_length("word") >= min_length) & (F.col("n") >= min_count)))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words, busy).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.rank") >= times * F.col("n")
    formed = saved(
        words.join(near, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, -F.col("best.rank")).alias("form_n"),
        )
    )
    roots = _last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

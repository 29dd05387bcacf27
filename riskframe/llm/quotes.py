"""Link quoted passages to the messages they come from and thread the replies.

Quoting adds a ``>`` to every line, so a paragraph keeps its shape at any depth. Each
paragraph is hashed without its marks; a quoted one belongs to the last earlier message of
the conversation that wrote the same words itself. Texts are cut up inside their rows: only
hashes are exchanged to find the links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskframe.llm.text import saved

#: Stands between a line's marks and its words.
BAR = "\x01"


def paragraphs(text: Column) -> Column:
    """Cut a text into paragraphs of one quote level: an array of ``level`` (0: the author's own words) and ``text``.

    Paragraphs end at blank lines and where the level changes. They have no marks and no
    white space at the ends of lines.
    """
    # "> > words" becomes ">>|words". Only \n ends a line for these patterns.
    marks = F.regexp_replace(text, r"(?dm)(?:^|\G)[ \t]?>", ">")
    barred = F.regexp_replace(marks, r"(?dm)^(>*+)[ \t]?", f"$1{BAR}")
    trimmed = F.regexp_replace(barred, r"(?dm)(?<![^\S\n])[^\S\n]++$", "")
    runs = F.regexp_extract_all(trimmed, F.lit(r"(?dm)^(>*+)\x01[^\n]++(?:\n\1\x01[^\n]++)*+"), F.lit(0))
    return F.transform(
        runs, lambda p: F.struct((F.instr(p, BAR) - 1).alias("level"), F.regexp_replace(p, r"(?dm)^>*+\x01", "").alias("text"))
    )


def _digest(text: Column) -> Column:
    """Equal for texts that differ in white space or case only."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(text, r"\s+", " "))))


def quoted_origins(cut: DataFrame) -> DataFrame:
    """For each quoted paragraph, the last earlier message of its scope that wrote it.

    ``cut`` has ``scope, order, id`` and ``parts`` (see :func:`paragraphs`). Returns ``scope, id, level,
    from_order, from_id``; paragraphs whose origin isn't there are left out.
    """
    hashed = F.transform("parts", lambda p: F.struct(p["level"].alias("level"), _digest(p["text"]).alias("digest")))
    written = cut.where("scope is not null and order is not null").select("scope", "order", "id", F.explode(F.array_distinct(hashed)).alias("part"))
    written = written.select("scope", "order", "id", "part.*")
    own = F.when(F.col("level") == 0, F.struct(F.col("order").alias("from_order"), F.col("id").alias("from_id")))
    earlier = W.partitionBy("scope", "digest").orderBy("order").rangeBetween(W.unboundedPreceding, -1)
    return (
        written.withColumn("origin", F.max(own).over(earlier))
        .where("level > 0 and origin is not null")
        .select("scope", "id", "level", "origin.*")
    )


def _depths(parents: DataFrame) -> DataFrame:
    """``scope, id, root, depth`` from ``scope, id, parent``. Each pass doubles the reach of the links that end below a root."""
    open_links = F.lit(True).alias("open")
    reach = saved(parents.select("scope", "id", F.col("parent").alias("root"), F.lit(1).alias("depth"), open_links))
    while not reach.where("open").isEmpty():
        onward = reach.select(
            "scope", F.col("id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), F.col("open").alias("goes_on")
        )
        moved = reach.where("open").join(onward, ["scope", "root"], "left").select(
            "scope",
            "id",
            F.coalesce("next", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("goes_on", F.lit(False)).alias("open"),
        )
        reach = saved(moved.union(reach.where("not open")))
    return reach.drop("open")


def reply_threads(messages: DataFrame, id_col: str, scope_col: str, order_col: str, text_col: str = "text") -> DataFrame:
    """Thread messages by what they quote and strip the quotes.

    Originals are looked for among earlier messages (by ``order_col``, a whole number) of the same
    ``scope_col``, within which an id stands for one message. A message answers the latest
    origin of its outermost quotes. Returns one row for each given row: ``id``, ``scope``, ``order``, ``parent``
    (null if it quotes no known message), ``root`` (first message of its thread), ``depth``
    (replies down from there) and ``text``, the author's own paragraphs. Sorted by
    root, depth and order, every message follows the one that it answers.

    Messages without a scope, an order or an id answer none and are answered by none. Null texts are
    empty. Rows that repeat are returned each. An empty table gives no rows, and other columns are ignored.
    """
    given = messages.select(
        F.col(id_col).alias("id"),
        F.col(scope_col).alias("scope"),
        F.col(order_col).cast("long").alias("order"),
        paragraphs(F.coalesce(text_col, F.lit(""))).alias("parts"),
    )
    outermost = F.struct(-F.col("level"), "from_order", "from_id")
    parents = (
        quoted_origins(given.where("id is not null")).groupBy("scope", "id").agg(F.max(outermost)["from_id"].alias("parent"))
    )
    parents = saved(parents)
    linked = parents.join(_depths(parents), ["scope", "id"])
    own = F.array_join(F.transform(F.filter("parts", lambda p: p["level"] == 0), lambda p: p["text"]), "\n\n")
    return (
        given.select("id", "scope", "order", own.alias("text"))
        .join(linked, ["scope", "id"], "left")
        .select("id", "scope", "order", "parent", F.coalesce("root", "id").alias("root"), F.coalesce("depth", F.lit(0)).alias("depth"), "text")
    )

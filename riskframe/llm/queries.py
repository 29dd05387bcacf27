"""The named queries on training text: each takes a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import decontamination, exact_dedup, language_model, licenses, mixing, quality, repeated_spans, simhash, token_rollups, url_rules
from riskframe.llm.license_notices import NOTICES
from riskframe.llm.text import ascii_lower, row_key, saved
from riskframe.session import fresh_work_dir

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
ACCEPTED_SCORE = 0.3
URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]
# Names of sites that hold no prose worth learning from: a word that each has, and how it stands in the name.
BLOCKED_SITES = {
    # advertisements and trackers
    "ads": "ads",
    "adserver": "adserver",
    "clicktrack": "clicktrack",
    "popunder": "popunder",
    # adult content
    "adult": "adult-(x+|cams?|chat|dating|films?|movies?|sex|toys|tube|videos?)",
    "escorts": "escorts",
    "porn": "porn",
    "porno": "porno",
    "webcam": "(adult|live|sex)-webcam",
    "xxx": "xxx",
    # gambling
    "bets": "(free|live|online|sports?)-bets",
    "betting": "(free|live|online|sports?)-betting",
    "casino": "casino",
    "casinos": "casinos",
    "jackpot": "(big|mega|win)-jackpot",
    "slots": "(free|online|play)-slots",
    # medicines and loans by junk mail
    "loans": "(fast|instant|payday|quick)-loans",
    "pharmacy": "(cheap|discount|online)-pharmacy",
    "pills": "(buy|cheap|diet|discount|online)-pills",
    "viagra": "viagra",
    # pages made for search engines, and stolen software
    "farm": "(article|content|link|spam)-farm",
    "spam": "spam",
    "backlinks": "(buy|cheap|free)-backlinks",
    "warez": "warez",
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, which one of each group stays, and a digest of every text."""
    docs = table(spark, data_dir, "documents")
    text = ascii_lower(F.coalesce("text", F.lit("")))
    # The digest is part of the id, so that rows with a null or repeated doc_id keep their own.
    digested = docs.select(F.struct("doc_id", F.sha2(text, 256).alias("text_sha256")).alias("row"), "text")
    return exact_dedup.exact_duplicates(digested, "row").select(
        "row.doc_id", F.col("keep_id.doc_id").alias("keep_id"), "group_size", "kept", "row.text_sha256"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return decontamination.contained_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes. Rows that repeat are documents each."""
    docs = table(spark, data_dir, "documents")
    measured = mixing.measured(docs.withColumn("row", row_key(docs)), "row")
    counted = measured.groupBy(*measured.columns).count()
    copy = F.explode(F.expr("sequence(1L, count)")).alias("copy")
    sized = saved(counted.select("*", copy).withColumn("id", F.struct("id", "copy")).select(*measured.columns))
    targets = saved(mixing.source_targets(sized, SOURCE_WEIGHTS, MOST_REPEATS))
    taken = mixing.mix(sized, targets).groupBy("id").agg(F.sum("words").alias("taken"))
    of_source = targets.select(F.col("source").alias("of_source"), "source_size", "target")
    return (
        sized.join(taken, "id", "left")
        .join(of_source, F.col("source").eqNullSafe(F.col("of_source")))
        .select(
            "id.id.doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
        )
    )


def held_out() -> Column:
    """Whether a document is kept from training, so that its score can be checked against its label."""
    # A missing id counts as an empty one.
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of those not held out."""
    docs = table(spark, data_dir, "documents")
    model = quality.train(docs, table(spark, data_dir, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED_SCORE).cast("int"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each web page's address is allowed, and by which rule."""
    sites = [("block", word, pattern) for word, pattern in BLOCKED_SITES.items()]
    rules = url_rules.prefix_rules(spark, URL_RULES).union(url_rules.host_pattern_rules(spark, sites))
    judged = url_rules.judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def license_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents name their licence."""
    return licenses.license_notices(table(spark, data_dir, "documents"), NOTICES)


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of the corpus by source, language and tokenizer, without withdrawn documents.

    The first batch adds every document with a guess of its tokens, the second revises the
    guesses to counts, the third takes out documents labelled toxic. The vocabularies
    lie in the folder that the environment variable TOKENIZER_DIR names.
    """
    toxic = table(spark, data_dir, "labels").where("toxic = 1").select("doc_id")
    vocabularies = [os.path.join(os.environ["TOKENIZER_DIR"], f"{v}.tiktoken") for v in ("byte_bpe_50k", "byte_bpe_multi_50k")]
    docs = table(spark, data_dir, "documents")
    guesses = token_rollups.estimated_tokens(docs, vocabularies)
    counts = saved(token_rollups.document_tokens(docs, vocabularies))
    added, removed = F.lit(1).alias("sign"), F.lit(-1).alias("sign")
    path = fresh_work_dir(spark, "token-totals")
    batches = {
        "arrivals": guesses.select("*", added),
        "revisions": guesses.select("*", removed).union(counts.select("*", added)),
        "withdrawals": counts.join(toxic, "doc_id", "left_semi").select("*", removed),
    }
    for name, changes in batches.items():
        token_rollups.commit_batch(token_rollups.signed_totals(changes), path, name)
    return token_rollups.token_totals(spark, path)


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats 50 bytes or more of an earlier one, and a digest of the rest."""
    return repeated_spans.remove_repeats(table(spark, data_dir, "documents"), with_kept=False).drop("kept")


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is, by a language model that learns from nine tenths of them."""
    # A missing id counts as an empty one.
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    return language_model.score_texts(table(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out")))

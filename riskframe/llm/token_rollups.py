"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A change is a row with a sign: +1 for a document that arrives, -1 for one that goes, both
for one that is revised. Each batch adds its sums to the table as rows under the batch's
name. A batch that runs again adds rows under a new run of the same name, and readers
count one whole run of each batch, so no total counts twice and nothing is rewritten.
"""

from __future__ import annotations

import base64
import os
import uuid

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.text import saved

#: How these vocabularies split text before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ["source", "lang", "tokenizer"]
SUMS = ["documents", "tokens"]
DELTA = "batch string, run string, rows_in_run long, source string, lang string, tokenizer string, documents long, tokens long"


def token_count(spark: SparkSession, vocabulary: str, text: str) -> Column:
    """Tokens of a text column under a ``.tiktoken`` rank file, which only the driver reads."""
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    shared = spark.sparkContext.broadcast(ranks)  # as large as the vocabulary
    encoders = []

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        if not encoders:
            encoders.append(tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={}))
        return texts.map(lambda t: len(encoders[0].encode_ordinary(t)) if t else 0).astype("int64")

    return count(text)


def document_tokens(docs: DataFrame, vocabularies: list[str], id_col: str = "doc_id") -> DataFrame:
    """``id_col, source, lang, tokenizer, tokens`` for each document and vocabulary.

    A tokenizer's name is its file's. A null text has no tokens.
    """
    counts = [
        F.struct(
            F.lit(os.path.basename(path).removesuffix(".tiktoken")).alias("tokenizer"),
            token_count(docs.sparkSession, path, "text").alias("tokens"),
        )
        for path in vocabularies
    ]
    return docs.select(id_col, "source", "lang", F.explode(F.array(*counts)).alias("count")).select(id_col, "source", "lang", "count.*")


def estimated_tokens(docs: DataFrame, vocabularies: list[str], id_col: str = "doc_id", bytes_a_token: int = 4) -> DataFrame:
    """What :func:`document_tokens` returns, guessed from the length of each text, for totals before the texts are cut."""
    names = F.array(*(F.lit(os.path.basename(path).removesuffix(".tiktoken")) for path in vocabularies))
    guess = F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / bytes_a_token)
    return docs.select(id_col, "source", "lang", F.explode(names).alias("tokenizer"), guess.alias("tokens"))


def signed_totals(changes: DataFrame) -> DataFrame:
    """Sum changes into one delta per source, language and tokenizer.

    A change is a row of :func:`document_tokens` with a ``sign``. A revised count is two: the old with -1, the new with +1.
    """
    return changes.groupBy(*KEYS).agg(
        F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens")
    )


def commit_batch(deltas: DataFrame, path: str, batch: str) -> None:
    """Add one batch's deltas to the table at ``path``. Running a batch again changes no total."""
    rows = saved(deltas.select(*KEYS, *SUMS))
    whole = {"batch": F.lit(batch), "run": F.lit(uuid.uuid4().hex), "rows_in_run": F.lit(rows.count()).cast("long")}
    rows.withColumns(whole).write.mode("append").parquet(path)


def token_totals(spark: SparkSession, path: str) -> DataFrame:
    """Current totals: the sum of one whole run of every batch, without groups that are gone."""
    deltas = spark.read.schema(DELTA).parquet(path)
    whole = deltas.groupBy("batch", "run").agg((F.count("*") == F.max("rows_in_run")).alias("whole")).where("whole")
    counted = whole.groupBy("batch").agg(F.min("run").alias("run"))
    return (
        deltas.join(counted, ["batch", "run"])
        .groupBy(*KEYS)
        .agg(*(F.sum(c).alias(c) for c in SUMS))
        .where("documents <> 0 or tokens <> 0")
    )

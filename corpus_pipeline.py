"""Turn raw documents into a training mix, in stages that each write a table.

``STAGES`` lists the stages in order. Each takes the session, the documents that the
stage before it kept, and the folder of input tables. Stages tell documents apart by
whole rows, as an id may be missing or occur with several texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import decontamination, exact_dedup, mixing, quality, simhash
from riskframe.llm.queries import ACCEPTED_SCORE, MOST_REPEATS, SOURCE_WEIGHTS, held_out, table
from riskframe.llm.text import row_key, saved
from riskframe.session import fresh_work_dir


def keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("row", row_key(docs))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The keyed documents whose ``row`` isn't among the dropped, each once, without their key."""
    return docs.join(dropped, "row", "left_anti").dropDuplicates(["row"]).drop("row")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train(docs, table(spark, sf_dir, "labels").where(~held_out()))
    return docs.where(quality.quality_score(model, "text") >= ACCEPTED_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    docs = keyed(docs)
    return without(docs, exact_dedup.exact_duplicates(docs, "row").where("row <> keep_id").select("row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    docs = keyed(docs)
    return without(docs, simhash.near_duplicates(docs, id_col="row").where("row <> component_id").select("row"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    docs = keyed(docs)
    leaks = decontamination.contained_items(docs, table(spark, sf_dir, "benchmark"), id_col="row")
    return without(docs, leaks.select("row").distinct())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into blocks and mix the sources by weight."""
    docs = keyed(docs).dropDuplicates(["row"])
    sized = saved(mixing.measured(docs, "row"))
    targets = saved(mixing.source_targets(sized, SOURCE_WEIGHTS, MOST_REPEATS))
    mixed = mixing.mixed_text(docs, mixing.mix(sized, targets), "row")
    return mixed.select("shard", "place", "in_block", "row.doc_id", "text")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing and rereading the result of each."""
    docs, folder = table(spark, sf_dir, "documents"), fresh_work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""A training corpus made from raw documents, in stages that each keep a table.

``STAGES`` lists ``(name, function)`` in order.  A function takes
``(spark, docs, data_dir)`` and returns the documents it keeps; every stage
but the last returns the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm import decontamination, mixing, ngram_join, secrets, toxicity
from wattlake.llm.tasks import lookup_keys
from wattlake.session import checkpoint_root
from wattlake.sources.tables import read_input


def _documents(df: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of the document rows that an operation returns as ``doc``."""
    return df.select(*(F.col("doc").getField(name).alias(name) for name in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that are more likely toxic than not."""
    scored = toxicity.score_toxicity(docs, read_input(spark, data_dir, "labels"))
    return _documents(scored.where("score < 0.5"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: the one of the smallest id."""
    groups = ngram_join.similar_documents(docs)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(lookup_keys(dropped), "doc_id", "left_anti")
    # rows that repeat an id are copies too where their text is the same
    repeated = lookup_keys(groups.groupBy("doc_id").count().where("count > 1").select("doc_id").dropna())
    once = kept.join(repeated, "doc_id", "left_anti")
    return once.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that hold a passage of the benchmark."""
    found = decontamination.find_passages(docs, read_input(spark, data_dir, "benchmark"))
    return _documents(found.where(F.size("hits") == 0), docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces every secret by the name of its kind; all documents stay."""
    found = secrets.scan_secrets(docs)
    clean = _documents(found.withColumn("doc", F.col("doc").withField("text", F.col("redacted"))), docs.columns)
    return clean.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds how often to read each document, and drops those to leave out."""
    mixed = mixing.mix_to_targets(docs, read_input(spark, data_dir, "labels")).where("copies > 0")
    return mixed.select("doc.*", "rate", "copies")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mixing", mix_domains),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared
    checkpoint folder and read again by the next stage."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_input(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

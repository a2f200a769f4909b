"""Each operation applied to the tables of a data folder.

Every function takes ``(spark, data_dir)`` and works on whole tables:
``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm import (
    decontamination,
    line_quality,
    manifest,
    mixing,
    ngram_join,
    passages,
    secrets,
    token_alignment,
    token_counts,
    top_products,
    toxicity,
    vector_neighbours,
)
from wattlake.sources.tables import read_input

BASE_SECRETS = ("assign", "access", "hex")
TOKEN_LIMIT = 1024


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept for testing a model instead of training it."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def _scored(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs, labels = (read_input(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = _held_out(5, 0)
    return _scored(toxicity.score_toxicity(docs.select("doc_id", "text"), labels.where(~held_out)), held_out)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to read each document so that domains reach their target shares."""
    docs, labels = (read_input(spark, data_dir, name) for name in ("documents", "labels"))
    mixed = mixing.mix_to_targets(docs, labels)
    return mixed.select("doc.doc_id", "doc.source", "tokens", *(F.col("shares")[d].alias(d) for d in mixing.TARGETS), "rate", "copies")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, as counts, spans and a digest of the base kinds."""
    found = secrets.scan_secrets(read_input(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_SECRETS))
    return found.select(
        "doc.doc_id", *map(count, BASE_SECRETS), F.sha2(joined(base), 256).alias("base_sha256"), joined("secrets").alias("spans")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document also stands in the benchmark."""
    docs, benchmark = (read_input(spark, data_dir, name) for name in ("documents", "benchmark"))
    found = decontamination.find_passages(docs.select("doc_id", "text"), benchmark)
    hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda total, h: total + h["end"] - h["start"])
    return found.select(
        "doc.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return ngram_join.similar_documents(read_input(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token count of every document."""
    counted = token_counts.add_token_counts(read_input(spark, data_dir, "documents").select("doc_id", "text"))
    return counted.select("doc.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labels."""
    docs, labels = (read_input(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = _held_out(3, 1)
    return _scored(line_quality.score_quality(docs.select("doc_id", "text"), labels.where(~held_out)), held_out)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with passages that other documents hold too, and what to cut."""
    return passages.repeated_passages(read_input(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links and the group of every embedding."""
    return vector_neighbours.similar_vectors(read_input(spark, data_dir, "embeddings"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hash tree over all documents, and whether each one still fits it.

    One document in seven is checked with a changed length, as if someone had
    tampered with it since.
    """
    docs = read_input(spark, data_dir, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    values = {c: F.col(c) for c in docs.columns}
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    now = F.when(tampered, manifest.row_digest(*(values | {"n_chars": F.col("n_chars") + 1}).values()))
    leaves = docs.select("doc_id", "lang", manifest.row_digest(*values.values()).alias("leaf"), now.alias("now"))
    proved = manifest.build_manifest(leaves, "lang", "doc_id", "leaf").withColumn("now", F.coalesce("now", "leaf"))
    text = lambda name: F.lower(F.hex(name)).alias(name)
    return manifest.fold_proofs(proved, "now").select(
        "doc_id", "leaf", text("subroot"), text("root"), manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.lower(F.hex("root"))).alias("verified"),
    )


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return token_alignment.align_tokens(read_input(spark, data_dir, "documents"))


def best_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings of the greatest inner product with every fiftieth one."""
    vectors = read_input(spark, data_dir, "embeddings")
    return top_products.top_products(vectors, vectors.where("vec_id % 50 = 0"))

"""Corpus jobs over the tables of a data folder, as functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck.llm import collocations, decontaminate, exact_dedup, html_text, jaccard, licenses, nearest, packing, quality, secret_scan, sharding, token_codes
from flowdeck.workspace import fresh_dir, read_table


def token_codes_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a store of addressable token codes, as read back from it."""
    at = fresh_dir(spark, "token-codes")
    token_codes.write_codes(read_table(spark, data_dir, "documents"), at, token_codes.tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_codes.document_index(spark, at).withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, exact or edited, at their best place."""
    found = decontaminate.find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    packed = packing.pack_documents(read_table(spark, data_dir, "documents"), token_codes.tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=4096)
    return packed.withColumnRenamed("id", "doc_id")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its place in one of 16 shards of nearly equal bytes."""
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents"), shards=16)
    return placed.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.label_documents(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word", F.col("phrase_labels").alias("base_labels"), "labels", "score"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    docs = read_table(spark, data_dir, "documents")
    return exact_dedup.mark_duplicates(docs, carry=("doc_id",), digest_all=True).withColumnRenamed("digest", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest document that similar texts link it to."""
    return jaccard.similar_groups(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def graded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with grades from a model fitted on the labels: one grade each for good quality and for not being toxic."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))
    return quality.grade_documents(docs, quality.fit_documents(read_table(spark, data_dir, "documents"), labels))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected grade, its chance of the best one, and whether it is kept."""
    docs = graded(spark, read_table(spark, data_dir, "documents").select("doc_id", "text"), data_dir)
    return docs.select("doc_id", "expected_grade", "best_grade", (F.col("best_grade") >= quality.KEEP).alias("kept"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts per pattern, and all places as kind:start:end."""
    found = secret_scan.scan_documents(read_table(spark, data_dir, "documents"))
    by_pattern = F.filter("findings", lambda x: x["kind"] != "model")
    places = lambda findings: F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    kinds = F.transform("findings", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in secret_scan.KINDS]
    return found.select(F.col("id").alias("doc_id"), *counts[:3], F.sha2(places(by_pattern), 256).alias("base_sha256"), places(F.col("findings")).alias("spans"), counts[3])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector the 20 others of largest inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    found = nearest.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words hold together best."""
    return collocations.find_collocations(read_table(spark, data_dir, "documents"))

"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
with all their columns; the last one returns where each piece of text goes.
``run`` writes every stage's result and reads it back for the next, so a
failed run loses one stage at most.

Executors keep what earlier stages made them allocate, so memory is shared by
all stages.  Those that work on texts in Python set the session's limit for the
bytes handed over at once to ``BATCH_BYTES``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck.llm import decontaminate, exact_dedup, jaccard, packing, quality, queries, token_codes
from flowdeck.workspace import read_table, stored

#: Most bytes of documents that a task hands to Python at once.
BATCH_BYTES = 4 << 20
#: Words whose token ids a Python process remembers.
MOST_WORDS = 150_000


def small_batches(spark: SparkSession) -> None:
    """Let tasks hand documents to Python in batches of ``BATCH_BYTES`` at most; results do not depend on it."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model does not expect to have the best grade."""
    small_batches(spark)
    given = {c: f"given_{c}" for c in docs.columns if c.lower() in ("expected_grade", "best_grade")}
    good = queries.graded(spark, docs.withColumnsRenamed(given), data_dir).where(F.col("best_grade") >= quality.KEEP)
    return good.drop("expected_grade", "best_grade").withColumnsRenamed({new: c for c, new in given.items()}).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of similar texts."""
    small_batches(spark)
    return jaccard.keep_one_per_group(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    small_batches(spark)
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    small_batches(spark)
    packed = packing.pack_documents(docs, token_codes.tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=4096, most_words=MOST_WORDS)
    return packed.withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", good_documents),
    ("exact_duplicates", distinct_documents),
    ("near_duplicates", dissimilar_documents),
    ("benchmark_passages", clean_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs

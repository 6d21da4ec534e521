"""From raw documents to token ids: quality, near duplicates, benchmark leaks, secrets, encoding.

Each stage takes ``(spark, docs, base)``, with ``base`` the folder that holds the ``labels`` and
``benchmark`` tables, and works on all rows that the stage before it kept. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curatorium.llm import bpe, jaccard, quality, queries, secrets, templates
from curatorium.llm.tables import written


def keep_good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the ordinal quality model expects below the best grade."""
    grades = queries.graded_labels(queries.table(spark, base, "labels"))
    return quality.grade(docs, quality.train(docs, grades, n_grades=3)).where("kept").select(*docs.columns)


def keep_distinct_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near-equal texts."""
    return jaccard.distinct_documents(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with other numbers, names or units."""
    leaks = written(templates.contaminated(docs, queries.table(spark, base, "benchmark")).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct(), "leaks")
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["_id"]) & (key == leaks["_key"]), "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace every secret in a text by a mark; ``n_chars`` follows the new text."""
    found = secrets.find_secrets(docs, secrets.train_ratio(secrets.labelled_strings(docs)), output="_secrets")
    some = F.size("_secrets") > 0
    text = F.when(some, secrets.redact(F.col("text"), F.col("_secrets"))).otherwise(F.col("text"))
    return (found.withColumn("text", text).withColumn("n_chars", F.when(some, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(*docs.columns))


def encode_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every text, as little-endian unsigned 32-bit integers."""
    coded = bpe.encode(docs, bpe.default_vocabulary())
    return coded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_distinct_documents),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("BPE encoding", encode_documents),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` table of ``base``; each one's result is written and read again."""
    docs = queries.table(spark, base, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, base), "corpus-stage")
    return docs

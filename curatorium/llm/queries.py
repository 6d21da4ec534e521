"""Runnable jobs over the text tables of a folder: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import alignment, bpe, chat, filters, jaccard, prefix_bpe, quality, rules, secrets, sharding, templates
from .ranks import read_ranks


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def graded_labels(labels: DataFrame) -> DataFrame:
    """Grades from labels: 0 toxic, 1 poor, 2 good; a label with neither mark has none."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2).alias("grade"))


def graded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Expected grade of every document, its chance of the best grade, and whether it is kept."""
    docs = table(spark, base, "documents")
    model = quality.train(docs, graded_labels(table(spark, base, "labels")), n_grades=3)
    return quality.grade(docs, model).select("doc_id", "expected_grade", "tail_probability", "kept")


def sharded_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents in random order in 16 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    return (sharding.shuffle_into_shards(table(spark, base, "documents"), shards=16)
            .select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                    F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))


def rule_checked_documents(spark: SparkSession, base: str) -> DataFrame:
    """Counts of every document and the verdict of certified quality rules, by language."""
    measured = rules.measure(table(spark, base, "documents"))
    good = table(spark, base, "labels").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic")).where("quality = 1 AND toxic = 0")
    columns = ["doc_id", "lang", *rules.COUNTS, "base_failed"]
    measured = rules.written(measured.select(*columns), "measured-documents")
    holdout = measured.join(good.select("doc_id"), "doc_id").where("NOT base_failed")
    judged = rules.judge(measured, rules.certified_cutoffs(holdout, "lang"), "lang")
    return judged.select("doc_id", *rules.COUNTS, "base_failed", "kept")


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: known patterns counted and digested, and all spans with random strings."""
    docs = table(spark, base, "documents")
    found = secrets.find_secrets(docs, secrets.train_ratio(secrets.labelled_strings(docs)))
    of = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long")
    known = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select("doc_id", of(0).alias("n_assign"), of(1).alias("n_access"), of(2).alias("n_hex"),
                        F.sha2(secrets.span_text(known).cast("binary"), 256).alias("base_sha256"), secrets.span_text(F.col("secrets")).alias("spans"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items that documents hold, also with other numbers, names or units."""
    return templates.contaminated(table(spark, base, "documents"), table(spark, base, "benchmark")).drop("text_key")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its number of shingles, the class of equal texts and the component of near-equal ones."""
    found = jaccard.near_duplicates(table(spark, base, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "class_id")


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Number of tokens of every document, with digests of its token ids and of the text decoded from them."""
    vocabulary = bpe.default_vocabulary()
    coded = bpe.encode(table(spark, base, "documents").select("doc_id", "text"), vocabulary, decoded="decoded")
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def piece_encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Number of scored-piece tokens of every document, with digests of its token ids and of the text decoded from them."""
    coded = prefix_bpe.encode(table(spark, base, "documents").select("doc_id", "text"), prefix_bpe.default_pieces())
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def aligned_documents(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of two tokenizers aligned within every document, with how common their links are in all documents."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    found = alignment.align(docs, read_ranks(), alignment.read_model()).select("doc_id", "alignment.*")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    scored = alignment.score_links(found.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def filter_audit(spark: SparkSession, base: str) -> DataFrame:
    """What each of five quality filters removes in every order of applying them, by language, with its Shapley share."""
    return filters.audit(filters.failed_rows(table(spark, base, "documents"), table(spark, base, "labels"), part="lang"))


def rotated_dialogues(spark: SparkSession, base: str) -> DataFrame:
    """Every dialogue from the perspective of each of its participants, with training masks."""
    return chat.rotate_perspectives(table(spark, base, "conversations"))

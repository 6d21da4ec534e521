"""Token totals kept up to date by signed changes, committed in batches that can be repeated.

Each batch adds up its changes by source, language and tokenizer: an insert counts a text's tokens
once, a delete takes them back, a revision takes back the old count and adds the new one. The sums
are appended under an attempt name, and a commit row then makes that attempt count. Totals add up
one committed attempt for each batch, so a batch that failed halfway or ran twice changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .ranks import RankEncoder, read_ranks

GROUP = ("source", "lang", "tokenizer")
DELTAS = "batch string, attempt string, source string, lang string, tokenizer string, documents long, tokens long"
COMMITS = "batch string, attempt string"


def token_count(text: Column, tokenizer: str = "byte_bpe_50k", folder: str | None = None) -> Column:
    """Number of tokens of each whole text by a rank file in ``folder`` (by default ``TOKENIZER_DIR``); null and empty texts have 0."""
    ranks = read_ranks(tokenizer, folder)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = RankEncoder(ranks).encode
        for batch in batches:
            yield pa.array([len(encode(t.as_py() or "")) for t in batch], pa.int64())

    return count(text.cast("string"))


def inserted(counted: DataFrame) -> DataFrame:
    """Changes for new texts from ``counted (source, lang, tokenizer, tokens)``."""
    return counted.select(*GROUP, F.lit(1).alias("documents"), "tokens")


def deleted(counted: DataFrame) -> DataFrame:
    return counted.select(*GROUP, F.lit(-1).alias("documents"), (-F.col("tokens")).alias("tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes for texts whose count, group or tokenizer changed."""
    return deleted(before).union(inserted(after))


def open_totals(spark: SparkSession, root: str) -> None:
    """Make the tables under ``root`` where they are missing."""
    for name, schema in (("deltas", DELTAS), ("commits", COMMITS)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{root}/{name}")


def commit(changes: DataFrame, root: str, batch: str) -> bool:
    """Add a batch of changes to the totals under ``root``; false if the batch was committed before.

    Null sources, languages and counts are kept: nulls are a group, and a null count adds nothing.
    """
    spark, attempt = changes.sparkSession, uuid.uuid4().hex
    if not spark.read.schema(COMMITS).parquet(f"{root}/commits").where(F.col("batch") == batch).isEmpty():
        return False
    (changes.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"))
     .select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), *GROUP, "documents", "tokens")
     .write.mode("append").parquet(f"{root}/deltas"))
    spark.createDataFrame([(batch, attempt)], COMMITS).write.mode("append").parquet(f"{root}/commits")
    return True


def totals(spark: SparkSession, root: str) -> DataFrame:
    """``(source, lang, tokenizer, documents, tokens)`` over one committed attempt for each batch; empty groups go."""
    counted = spark.read.schema(COMMITS).parquet(f"{root}/commits").groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (spark.read.schema(DELTAS).parquet(f"{root}/deltas").join(counted, ["batch", "attempt"])
            .groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0 OR tokens <> 0"))

"""Readers for fetched response bodies held in the ``payload`` table.

Bodies are parsed with Spark's own ``from_xml`` / ``from_json`` against declared schemas, and
with anchored regular expressions for HTML fields. A body that does not parse yields no rows;
it never stops the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

USAGE_SCHEMA = ("category STRUCT<_name STRING>, images STRUCT<image ARRAY<STRUCT<_name STRING, _usage STRING>>>, "
                "_corrupt_record STRING")
XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}


def latest_by_url(payload: DataFrame) -> DataFrame:
    """One row per url: the latest ``fetched_at``, ties going to the smallest body text."""
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("body").asc())
    return payload.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def single_root(body: str) -> Column:
    """Whether a document ends with the first element it opens, which it closes once."""
    root = F.regexp_extract(body, r"(?s)^(?:\s|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>]*>)*<([A-Za-z_][^\s/>]*)", 1)
    close = F.concat(F.lit("</"), root, F.lit(">"))
    ended = F.rtrim(F.regexp_replace(F.regexp_replace(body, r"(?s)<!--.*?-->", ""), r"\s+", " "))
    return F.coalesce((root != "") & ended.endswith(close) & (F.size(F.split(ended, F.concat(F.lit(r"\Q"), close, F.lit(r"\E")))) == 2), F.lit(False))


def parse_usage(payload: DataFrame) -> DataFrame:
    """``(url, category, images)`` for well-formed usage responses; ``images`` keeps document order."""
    parsed = payload.where(single_root("body")).select("url", F.from_xml("body", USAGE_SCHEMA, XML_OPTIONS).alias("x"))
    return (parsed.where(F.col("x._corrupt_record").isNull())
            .select("url", F.col("x.category._name").alias("category"),
                    F.coalesce(F.col("x.images.image"), F.array()).alias("images")))


def usage_from_xml(payload: DataFrame, k: int = 24) -> DataFrame:
    """``(url, position, name, usage)``: the first ``k`` image elements of each latest response."""
    usage = parse_usage(latest_by_url(payload.where(F.col("source") == "usage")))
    return (usage.select("url", F.posexplode(F.slice("images", 1, k)).alias("pos", "img"))
            .select("url", (F.col("pos") + 1).cast("int").alias("position"), F.col("img._name").alias("name"),
                    F.col("img._usage").try_cast("long").alias("usage")))

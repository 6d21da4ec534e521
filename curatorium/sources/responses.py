"""Raw API answers about photos: one wide record per photo from its latest usable answers.

Each photo is asked for by several methods, and each method may have been tried several times. An
answer counts if it is well-formed XML whose root says ``stat="ok"``; a failure that came later
doesn't hide it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .payloads import single_root

TITLED = "ARRAY<STRUCT<_title STRING>>"
ANSWER = f"""_stat STRING, err STRUCT<_code STRING, _msg STRING>, photo STRUCT<
    _license STRING, _originalformat STRING, owner STRUCT<_nsid STRING, _username STRING, _realname STRING>, title STRING, description STRING,
    dates STRUCT<_posted STRING, _taken STRING>, tags STRUCT<tag ARRAY<STRUCT<_raw STRING>>>, urls STRUCT<url ARRAY<STRUCT<_VALUE STRING, _type STRING>>>,
    location STRUCT<_latitude STRING, _longitude STRING>>,
    sizes STRUCT<size ARRAY<STRUCT<_source STRING, _width STRING, _height STRING>>>, `set` {TITLED}, pool {TITLED}, _corrupt_record STRING"""
OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "ignoreSurroundingSpaces": "false"}


def parsed_answers(photo_response: DataFrame) -> DataFrame:
    """``photo_response`` with the parsed answer ``x`` and why it can't be used, ``reason`` (null for usable ones)."""
    parsed = photo_response.withColumn("x", F.from_xml("body", ANSWER, OPTIONS))
    error = F.concat_ws(" ", F.lit("error"), "x.err._code", F.concat(F.lit("("), "x.err._msg", F.lit(")")))
    reason = (F.when(F.col("x").isNull() | F.col("x._corrupt_record").isNotNull() | ~single_root("body"), "malformed_xml")
              .when(F.coalesce("x._stat", F.lit("")) != "ok", error))
    return parsed.withColumn("reason", reason)


def unusable_answers(photo_response: DataFrame) -> DataFrame:
    """``(photo_id, method, fetched_at, reason)`` for failed and malformed answers."""
    return parsed_answers(photo_response).where("reason IS NOT NULL").select("photo_id", "method", "fetched_at", "reason")


def assemble_records(photo_response: DataFrame) -> DataFrame:
    """One row for each photo with a usable ``info`` answer.

    Missing answers, absent or empty values and numbers that aren't whole give null; lists keep the
    document's order and are empty rather than null.
    """
    usable = parsed_answers(photo_response).where("reason IS NULL")
    of = lambda method, value: F.max_by(value, F.when(F.col("method") == method, F.struct("fetched_at", "body")))
    latest = usable.groupBy("photo_id").agg(
        F.max(F.col("method") == "info").alias("known"), of("info", F.col("x.photo")).alias("i"), of("sizes", F.col("x.sizes.size")).alias("sizes"),
        of("contexts", F.struct("x.set", "x.pool")).alias("c"), of("location", F.col("x.photo.location")).alias("l"))
    filled = lambda value: F.nullif(value, F.lit(""))
    trimmed = lambda value: filled(F.regexp_replace(value, r"^\s+|\s+$", ""))

    def whole(value: Column, kind: str) -> Column:
        return F.when(value.rlike(r"^[+-]?[0-9]+$"), value.try_cast(kind))

    def listed(values: Column, field: str) -> Column:
        return F.coalesce(F.transform(values, lambda v: v[field]), F.array().cast("array<string>"))

    size = F.get("sizes", F.size("sizes") - 1)
    return latest.where("known").select(
        F.col("photo_id").alias("id"), filled(F.col("i._license")).alias("license"), filled(F.col("i._originalformat")).alias("originalformat"),
        trimmed(F.col("i.title")).alias("title"), trimmed(F.col("i.description")).alias("description"), filled(F.col("i.dates._taken")).alias("taken"),
        whole(F.col("i.dates._posted"), "long").alias("posted"), filled(F.get("i.urls.url", F.lit(0))["_VALUE"]).alias("url"),
        *(filled(F.col(f"i.owner._{name}")).alias(name) for name in ("nsid", "username", "realname")),
        filled(size["_source"]).alias("source"), whole(size["_width"], "int").alias("width"), whole(size["_height"], "int").alias("height"),
        listed(F.col("i.tags.tag"), "_raw").alias("tags"), listed(F.col("c.set"), "_title").alias("sets"), listed(F.col("c.pool"), "_title").alias("pools"),
        filled(F.col("l._latitude")).alias("latitude"), filled(F.col("l._longitude")).alias("longitude"))

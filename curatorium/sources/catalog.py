"""Declared schemas and readers for the catalog, request and landed-source tables.

Schemas are declared, never inferred: a reader that infers would scan data on the driver and
could silently change a column's type between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

S, L, I, B, TS, D = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType(), T.DateType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LANG_TEXT = _struct(("lang", S), ("text", S))
CLAIM = _struct(("property", S), ("value", S), ("qualifier", S), ("ref_url", S), ("retrieved", D))

SCHEMAS: dict[str, T.StructType] = {
    "wiki_page": _struct(("page_id", L), ("page_namespace", I), ("page_title", S),
                         ("page_is_redirect", B), ("page_len", L), ("page_touched", TS)),
    "categorylinks": _struct(("cl_from", L), ("cl_to", S), ("cl_type", S), ("cl_timestamp", TS)),
    "revision": _struct(("rev_id", L), ("rev_page", L), ("rev_timestamp", TS), ("rev_user_text", S),
                        ("rev_comment", S), ("rev_minor", B)),
    "image": _struct(("img_name", S), ("img_width", L), ("img_height", L), ("img_size", L), ("img_sha1", S),
                     ("img_mime", S), ("img_phash", L), ("img_dhash", L), ("img_timestamp", TS)),
    "globalimagelinks": _struct(("gil_to", S), ("gil_wiki", S), ("gil_page", L), ("gil_page_namespace", S),
                                ("gil_page_title", S)),
    "page_text": _struct(("page_id", L), ("text", S), ("redirect_to", S)),
    "projects": _struct(("project", S), ("category", S), ("report_page", S), ("recursion", S)),
    "photo": _struct(("id", S), ("license", S), ("originalformat", S), ("title", S), ("description", S),
                     ("taken", S), ("posted", L), ("url", S),
                     ("owner", _struct(("nsid", S), ("username", S), ("realname", S))),
                     ("sizes", T.ArrayType(_struct(("label", S), ("source", S), ("width", I), ("height", I)))),
                     ("tags", T.ArrayType(S)), ("sets", T.ArrayType(S)), ("pools", T.ArrayType(S)),
                     ("latitude", S), ("longitude", S), ("media_sha1", S)),
    "payload": _struct(("url", S), ("source", S), ("page", I), ("body", S), ("fetched_at", TS)),
    "artwork": _struct(("acno", S), ("title", S), ("all_artists", S), ("date_text", S), ("medium", S),
                       ("url", S), ("file_path", S)),
    "entity": _struct(("entity_id", S), ("accession", S), ("labels", T.ArrayType(LANG_TEXT)),
                      ("descriptions", T.ArrayType(LANG_TEXT)), ("claims", T.ArrayType(CLAIM)),
                      ("modified", TS)),
    "upload_attempt": _struct(("batch_id", L), ("filename", S), ("attempt", I), ("code", S), ("message", S),
                              ("attempted_at", TS)),
    "new_page": _struct(("page_id", L), ("page_namespace", I), ("page_title", S), ("text", S), ("redirect_to", S),
                        ("categories", T.ArrayType(S)), ("created_at", TS)),
    "photo_response": _struct(("photo_id", S), ("method", S), ("body", S), ("fetched_at", TS)),
    "album_media": _struct(("thumb", S), ("sha1", S), ("size", L), ("landed_at", TS)),
}

CATALOG_TABLES = ("wiki_page", "categorylinks", "revision", "image", "globalimagelinks")

# Namespace numbers of the wiki.
NS_ARTICLE, NS_USER, NS_PROJECT, NS_FILE, NS_TEMPLATE, NS_CATEGORY = 0, 2, 4, 6, 10, 14


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table under ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Catalog:
    """Lazy, typed access to every table under one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def files(self) -> DataFrame:
        """File pages: ``(page_id, page_title)`` of namespace 6."""
        return self.wiki_page.where(F.col("page_namespace") == NS_FILE).select("page_id", "page_title")

    def payloads(self, *sources: str, tie: str = "shortest") -> DataFrame:
        """Latest fetch of each url among the given payload sources.

        A url fetched more than once keeps its row with the latest ``fetched_at``; remaining ties
        go to the shortest body (``tie='shortest'``, then the smallest body) or the longest one
        (``tie='longest'``).
        """
        return latest_payloads(self.payload.where(F.col("source").isin(*sources)), tie)


def latest_payloads(payload: DataFrame, tie: str = "shortest") -> DataFrame:
    """One row per url: the latest fetch, ties broken by body length then body text."""
    length = F.length("body")
    order = [F.col("fetched_at").desc(),
             length.asc() if tie == "shortest" else length.desc(),
             F.col("body").asc()]
    w = Window.partitionBy("url").orderBy(*order)
    return payload.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")

"""Legislation feed jobs: parse fetched Atom pages, classify, choose renditions, name, and plan uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import feed as ops
from ..session import work_path
from ..sources import feed as src
from ..sources.catalog import Catalog
from ..streaming import BatchTable

MANIFEST_COMMENT = "Batch upload of harbour orders"
RESUME_AT = 45


def pages(cat: Catalog) -> DataFrame:
    return src.good_pages(src.latest_feed_pages(cat.payload))


def entries(cat: Catalog) -> DataFrame:
    return src.feed_entries(pages(cat))


def feed_entries(spark: SparkSession, base: str) -> DataFrame:
    return entries(Catalog(spark, base)).drop("links", "fetched_at")


def feed_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Fetched feed pages that are not well-formed XML, with the reason."""
    return src.quarantine(src.latest_feed_pages(Catalog(spark, base).payload))


def classify_by_url(spark: SparkSession, base: str) -> DataFrame:
    return ops.classify_by_url(entries(Catalog(spark, base))).select("url", "position", "category", "key",
                                                                    "reject_reason")


def select_renditions(spark: SparkSession, base: str) -> DataFrame:
    return ops.renditions(entries(Catalog(spark, base)))


def build_feed_filenames(spark: SparkSession, base: str) -> DataFrame:
    return ops.named_renditions(entries(Catalog(spark, base))).select("url", "position", "ordinal", "filename")


def _frontier(cat: Catalog) -> tuple[DataFrame, DataFrame, DataFrame]:
    e = entries(cat)
    marked = ops.mark_new(ops.named_renditions(e), cat.wiki_page)
    return e, marked, ops.feed_frontier(pages(cat), e, marked)


def feed_frontier(spark: SparkSession, base: str) -> DataFrame:
    return _frontier(Catalog(spark, base))[2]


def slice_ordered(spark: SparkSession, base: str, skip: int = RESUME_AT) -> DataFrame:
    return ops.slice_ordered(entries(Catalog(spark, base)), skip)


def manifest_rows(cat: Catalog, batch_id: int, stop_early: bool = True) -> DataFrame:
    """``(batch_id, source, filename, comment, description)``: new renditions, one row per file
    name (the first rendition in feed order wins). With ``stop_early`` only entries before each
    year's first page without news count; otherwise all do."""
    e, marked, frontier = _frontier(cat)
    fresh = frontier if stop_early else e.select("year", "page", "position", "self_link").distinct()
    keep = fresh.join(e.select("url", "year", "page", "position", "title", "summary", "published", "subjects",
                                  "isbn"), ["year", "page", "position"])
    rows = (marked.where("is_new").drop("self_link").join(keep, ["url", "position"])
            .withColumn("description", ops.feed_description(F.col("title"), F.col("summary"), F.col("published"),
                                                            F.col("subjects"), F.col("category"), F.col("isbn"),
                                                            F.col("self_link"))))
    first = (rows.groupBy("filename")
             .agg(F.min(F.struct("year", "page", "position", "ordinal", "href", "description")).alias("r")))
    return first.select(F.lit(batch_id).cast("long").alias("batch_id"), F.col("r.href").alias("source"), "filename",
                        F.lit(MANIFEST_COMMENT).alias("comment"), F.col("r.description").alias("description"))


MANIFEST_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in ("source", "filename", "comment",
                                                                            "description")])


def write_manifest(spark: SparkSession, base: str, batch_id: int = 1, out: str | None = None,
                   dry_run: bool = False, stop_early: bool = True) -> DataFrame:
    """Write the batch's manifest rows to their own ``batch_id`` partition and return them as written.

    Other batches under ``out`` are left intact; a dry run returns the rows and writes nothing.
    """
    rows = manifest_rows(Catalog(spark, base), batch_id, stop_early)
    if dry_run:
        return rows
    table = BatchTable(spark, out or work_path(spark, "feed-manifest"), MANIFEST_SCHEMA)
    table.write(rows.drop("batch_id"), batch_id)
    return table.read().where(F.col("batch_id") == batch_id).select("batch_id", "source", "filename", "comment",
                                                                     "description")


def legislation_feed_manifest(spark: SparkSession, base: str, batch_id: int = 1) -> DataFrame:
    """The whole feed job's manifest for one batch, written and read back. New documents behind
    a fully known page are included."""
    return write_manifest(spark, base, batch_id, stop_early=False)

"""Catalog loading with validation: exact repeats dropped, dangling rows quarantined, counts kept.

Each table is shuffled once, by the column that names a page: rows meet their page there, and equal
rows meet each other, so the repeats need no shuffle of their own. No table is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.catalog import NS_FILE


def check_table(name: str, df: DataFrame, wiki_page: DataFrame) -> DataFrame:
    """The distinct rows of table ``name`` with the number of their ``copies`` and the ``reason`` to send them aside, or null."""
    found = F.col("_page").isNotNull()
    if name == "image":
        key, reason = "img_name", "no_file_page"
        pages = wiki_page.where(F.col("page_namespace") == NS_FILE).select(F.col("page_title").alias("_page"))
    elif name in ("categorylinks", "revision"):
        key, reason = {"categorylinks": "cl_from", "revision": "rev_page"}[name], "missing_page"
        pages = wiki_page.select(F.col("page_id").alias("_page"))
    else:
        return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).withColumn("reason", F.lit(None).cast("string"))
    judged = df.join(pages.distinct(), F.col(key) == F.col("_page"), "left").withColumn("reason", F.when(~found, reason)).drop("_page")
    return judged.groupBy(*df.columns, "reason").agg(F.count(F.lit(1)).alias("copies")).select(*df.columns, "copies", "reason")


def table_counts(name: str, checked: DataFrame) -> DataFrame:
    """``(table_name, rows_in, repeats, quarantined, rows_out)`` of one checked table."""
    return checked.agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows_in"), F.count(F.lit(1)).alias("_distinct"),
                       F.count("reason").alias("quarantined")).select(
        F.lit(name).alias("table_name"), "rows_in", (F.col("rows_in") - F.col("_distinct")).alias("repeats"), "quarantined",
        (F.col("_distinct") - F.col("quarantined")).alias("rows_out"))

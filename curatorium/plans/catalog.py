"""Catalog loading job: typed read, exact repeats dropped, dangling rows quarantined, counts reported."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..operators import tree, validate
from ..session import work_path
from ..sources.catalog import CATALOG_TABLES, Catalog
from .curation import written_plan


def load_and_validate(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write ``out/clean/<table>`` and ``out/quarantine/<table>`` (with ``reason``); return the counts.

    Each table is checked once; both outputs and the counts are taken from the same checked rows,
    so the report describes the output exactly.
    """
    cat = Catalog(spark, base)
    counts = []
    for name in CATALOG_TABLES:
        table = getattr(cat, name)
        checked = validate.check_table(name, table, cat.wiki_page).persist()
        checked.where("reason IS NULL").select(*table.columns).write.parquet(f"{out}/clean/{name}")
        checked.where("reason IS NOT NULL").drop("copies").write.parquet(f"{out}/quarantine/{name}")
        counts.append(written_plan(validate.table_counts(name, checked), f"counts-{name}"))
        checked.unpersist()
    return reduce(DataFrame.unionByName, counts)


def catalog_load_validate(spark: SparkSession, base: str) -> DataFrame:
    return load_and_validate(spark, base, work_path(spark, "catalog"))


def category_tree_issues(spark: SparkSession, base: str) -> DataFrame:
    """Categories in cycles, members of redirected categories, and members of categories without a page."""
    cat = Catalog(spark, base)
    return tree.category_tree_issues(cat.wiki_page, cat.page_text, cat.categorylinks, cat.new_page)

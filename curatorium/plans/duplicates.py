"""Duplicate-detection jobs over the catalog's image hashes, digests and file pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dedup
from ..sources.catalog import Catalog
from .curation import written_plan

MAX_BLOCK = 9900  # files in a block that one review run takes on


def duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    return dedup.duplicate_groups(Catalog(spark, base).image)


def sha1_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    return dedup.sha1_duplicate_groups(Catalog(spark, base).image)


def near_duplicate_pairs(spark: SparkSession, base: str, tolerance: int = 6) -> DataFrame:
    return dedup.near_duplicate_pairs(dedup.distinct_hashes(Catalog(spark, base).image), tolerance)


def approx_near_duplicate_pairs(spark: SparkSession, base: str, tolerance: int = 12) -> DataFrame:
    return dedup.approx_near_duplicate_pairs(dedup.distinct_hashes(Catalog(spark, base).image), tolerance)


def near_duplicate_sets(spark: SparkSession, base: str, tolerance: int = 6) -> DataFrame:
    image = Catalog(spark, base).image
    pairs = dedup.near_duplicate_pairs(dedup.distinct_hashes(image), tolerance)
    return dedup.near_duplicate_sets(pairs, image)


def search_files(spark: SparkSession, base: str, terms=("harbour",), mime: str = "image/jpeg",
                 min_width: int = 320) -> DataFrame:
    cat = Catalog(spark, base)
    return dedup.search_files(cat.wiki_page, cat.image, list(terms), mime, min_width)


def candidate_blocks(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return dedup.candidate_blocks(cat.wiki_page, cat.page_text)


def dual_hash_groups(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return dedup.dual_hash_groups(cat.wiki_page, cat.page_text, cat.image, max_files=MAX_BLOCK)


def exclude_linked(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return dedup.exclude_linked(dedup.duplicate_groups(cat.image), cat.wiki_page, cat.page_text)


def duplicate_tag_plan(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return written_plan(dedup.tag_duplicates(cat.image, cat.wiki_page, cat.page_text, cat.revision), "duplicate-tags")


def blocked_duplicate_tag_plan(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    labelled = dedup.dual_hash_groups(cat.wiki_page, cat.page_text, cat.image, max_files=MAX_BLOCK)
    return written_plan(dedup.blocked_duplicate_tag_plan(labelled, cat.wiki_page, cat.page_text, cat.revision), "block-duplicate-tags")


def skipped_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Blocks left out of the blocked job because they are too small or too large to compare."""
    return candidate_blocks(spark, base).where(F.col("status") != "ok")


def duplicate_merge_plan(spark: SparkSession, base: str) -> DataFrame:
    """Copies of byte-identical files to be given up; writes the merge, its page edits and the uses to change."""
    cat = Catalog(spark, base)
    merged, uses = dedup.merge_copies(cat.image, cat.wiki_page, cat.categorylinks, cat.globalimagelinks)
    merged = written_plan(merged, "merged-copies")
    written_plan(dedup.merge_edits(merged, cat.wiki_page, cat.page_text), "merge-edits")
    written_plan(uses, "merge-uses")
    return merged

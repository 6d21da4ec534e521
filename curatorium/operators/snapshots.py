"""Versioned page texts: edits rewrite only the hash buckets they touch.

A store keeps page texts in a fixed number of buckets by page id. Applying an edit plan writes new
files for the buckets that hold planned pages, one revision row for each page whose text changes,
and last a small list that says which version each bucket now comes from. Earlier versions stay
readable, and a run that stops before the list is written changes nothing.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import curate

BUCKETS = 64
PLACES = "version int, bucket int, written int"
PAGES = "page_id long, text string, redirect_to string, bucket int"
REVISIONS = "rev_id long, rev_page long, rev_timestamp timestamp, rev_user_text string, rev_comment string, rev_minor boolean, version int"


def _bucket(page_id: str = "page_id") -> Column:
    return F.pmod(F.hash(page_id), F.lit(BUCKETS))


class PageTexts(NamedTuple):
    """The page texts under ``root`` as of ``version``; ``places[b]`` is the version that wrote bucket ``b``."""

    spark: SparkSession
    root: str
    version: int
    places: tuple[int, ...]

    def _write(self, pages: DataFrame, buckets: list[int]) -> PageTexts:
        """The store after new contents for ``buckets``."""
        if buckets:
            (pages.select("page_id", "text", "redirect_to", _bucket().alias("bucket")).repartition("bucket")
             .write.partitionBy("bucket").parquet(f"{self.root}/pages/written={self.version}"))
        places = tuple(self.version if b in buckets else old for b, old in enumerate(self.places))
        self.spark.createDataFrame([(self.version, b, w) for b, w in enumerate(places)], PLACES).coalesce(1).write.parquet(
            f"{self.root}/places/v{self.version}")
        return self._replace(places=places)

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """``(page_id, text, redirect_to)`` of all pages, or of some buckets."""
        found = None
        for written in sorted(set(self.places)):
            own = [b for b, w in enumerate(self.places) if w == written and (buckets is None or b in buckets)]
            if own:
                part = self.spark.read.schema(PAGES).parquet(f"{self.root}/pages/written={written}").where(F.col("bucket").isin(own)).drop("bucket")
                found = part if found is None else found.union(part)
        return found

    def revisions(self) -> DataFrame:
        """Revision rows of all edits so far, with the ``version`` that each edit made."""
        if not self.version:
            return self.spark.createDataFrame([], REVISIONS)
        return self.spark.read.schema(REVISIONS).parquet(*(f"{self.root}/revisions/v{v}" for v in range(1, self.version + 1)))

    def apply(self, plan: DataFrame, revision: DataFrame, as_of: dt.datetime, user: str) -> PageTexts:
        """The next version after ``plan (page_id, new_text, comment)``; ``revision`` is the edit history so far.

        A new revision's id is its page id above the highest id in use, so a rerun on the same tables
        gives the same ids. A plan row for an unknown page creates it.
        """
        plan.select("page_id", "new_text", "comment", _bucket().alias("bucket")).write.parquet(f"{self.root}/plans/v{self.version + 1}")
        plan = self.spark.read.parquet(f"{self.root}/plans/v{self.version + 1}")
        buckets = [r.bucket for r in plan.select("bucket").distinct().collect()]  # at most BUCKETS
        old = self.read(buckets) if buckets else self.read().limit(0)
        applied = curate.apply_edits(old, plan)
        highest = max(part.agg(F.max("rev_id")).first()[0] or 0 for part in (revision, self.revisions()))
        lowest = min(plan.agg(F.min("page_id")).first()[0] or 0, 0)
        changed = applied.where("changed").select("page_id").join(plan.select("page_id", "comment"), "page_id")
        changed.select((F.col("page_id") - lowest + highest + 1).alias("rev_id"), F.col("page_id").alias("rev_page"), F.lit(as_of).cast("timestamp").alias("rev_timestamp"),
                       F.lit(user).alias("rev_user_text"), F.col("comment").alias("rev_comment"), F.lit(False).alias("rev_minor"),
                       F.lit(self.version + 1).alias("version")).write.parquet(f"{self.root}/revisions/v{self.version + 1}")
        pages = applied.join(old.select("page_id", "redirect_to"), "page_id", "left")
        return self._replace(version=self.version + 1)._write(pages, buckets)


def create(page_text: DataFrame, root: str) -> PageTexts:
    """A new store under ``root`` that holds ``page_text`` as version 0."""
    return PageTexts(page_text.sparkSession, root.rstrip("/"), 0, (0,) * BUCKETS)._write(page_text, list(range(BUCKETS)))


def load(spark: SparkSession, root: str, version: int | None = None) -> PageTexts:
    """The store under ``root`` as of ``version``, by default the latest that was completed."""
    places = spark.read.schema(PLACES).parquet(f"{root.rstrip('/')}/places/*")
    version = places.agg(F.max("version")).first()[0] if version is None else version
    rows = places.where(F.col("version") == version).orderBy("bucket").collect()
    return PageTexts(spark, root.rstrip("/"), version, tuple(r.written for r in rows))

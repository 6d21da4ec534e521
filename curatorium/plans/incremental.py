"""Incremental jobs run to completion over everything landed so far.

Each call takes fresh output and checkpoint folders under the shared checkpoint root, runs
the stream until it has consumed all available input, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports, scope, uploads
from ..session import work_path
from ..sources.catalog import Catalog
from ..streaming import incremental
from .curation import written_plan


def revision_incremental_load(spark: SparkSession, base: str) -> DataFrame:
    table = incremental.load_revisions(spark, base, work_path(spark, "revision-table"),
                                       work_path(spark, "revision-checkpoint"))
    return table.read().drop("batch_id")


def photo_incremental_screen(spark: SparkSession, base: str) -> DataFrame:
    accepted, rejected = incremental.screen_photos(spark, base, work_path(spark, "photo-screen"),
                                                   work_path(spark, "photo-screen-checkpoint"))
    return accepted.read().unionByName(rejected.read()).drop("batch_id")


def contributor_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    expanded = scope.expand_project_scope(cat.projects, cat.wiki_page, cat.categorylinks)
    files = reports.files_only(scope.scope_members(expanded, cat.wiki_page, cat.categorylinks))
    in_scope = written_plan(files.select("project", "page_id"), "files-in-scope")  # every micro-batch reads it
    table = incremental.contributor_counts(spark, base, in_scope,
                                           work_path(spark, "contributor-counts"),
                                           work_path(spark, "contributor-counts-checkpoint"))
    return incremental.current_counts(table)


def feed_incremental_ingest(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    table = incremental.ingest_feed(spark, base, cat.wiki_page, work_path(spark, "feed-manifest"),
                                    work_path(spark, "feed-checkpoint"))
    return incremental.first_sightings(table)


def upload_retry_stream(spark: SparkSession, base: str) -> DataFrame:
    """The retry queue, kept by a stream over the upload log."""
    table = incremental.fold_attempts(spark, base, work_path(spark, "upload-states"), work_path(spark, "upload-states-checkpoint"))
    return uploads.retry_queue(incremental.latest_states(table))

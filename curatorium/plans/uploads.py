"""Upload jobs over all sources: one manifest for a batch, and the files to try again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import uploads
from ..session import work_path
from ..sources.catalog import NS_FILE, Catalog
from ..streaming import BatchTable
from . import photos, portraits, recordings

# Sources in the order in which they win a file name.
PRIORITY = ("photo", "recording", "album", "portrait", "chart")
FIELDS = ("source", "item", "href", "filename", "description", "outcome")
SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in FIELDS])


def upload_retry_queue(spark: SparkSession, base: str) -> DataFrame:
    """The files still to be uploaded, with the next action and the earliest time for it."""
    return uploads.retry_queue(uploads.file_states(Catalog(spark, base).upload_attempt))


def candidates(spark: SparkSession, base: str) -> DataFrame:
    """``FIELDS`` of every photo, recording, album item, portrait and chart, with each source's own verdict."""
    cat = Catalog(spark, base)
    item = F.format_string("%s#%d", F.col("url"), F.col("position")).alias("item")
    parts = [
        photos.photo_ingest_manifest(spark, base).select(F.lit("photo").alias("source"), F.col("id").alias("item"), F.col("source").alias("href"),
                                                         "filename", "description", "outcome"),
        recordings.recording_ingest_manifest(spark, base).select(F.lit("recording").alias("source"), item, F.col("source").alias("href"),
                                                                 "filename", "description", "outcome"),
        recordings.album_uploads(cat).select(F.lit("album").alias("source"), item, F.col("thumb").alias("href"), "filename", "description", "outcome"),
        portraits.portrait_uploads(spark, base).select(F.lit("portrait").alias("source"), F.format_string("%s#%d", F.col("url"), F.col("ordinal")).alias("item"),
                                                       F.col("source").alias("href"), "filename", "description", "outcome"),
        portraits.chart_uploads(cat).select(F.lit("chart").alias("source"), F.concat_ws("#", "url", "kind").alias("item"), F.col("url").alias("href"),
                                            "filename", "description", F.lit("accepted").alias("outcome")),
    ]
    return reduce(DataFrame.unionByName, parts)


def write_batch(spark: SparkSession, base: str, out: str, batch_id: int = 1) -> tuple[BatchTable, BatchTable]:
    """Write one batch's manifest and rejects to ``out``; other batches there stay as they are.

    The sources are worked through once, into a table that both outputs read.
    """
    cat = Catalog(spark, base)
    found = work_path(spark, "upload-candidates")
    candidates(spark, base).write.mode("append").parquet(found)
    titles = cat.files().select("page_title").union(cat.new_page.where(F.col("page_namespace") == NS_FILE).select("page_title"))
    judged = uploads.one_per_name(spark.read.schema(SCHEMA).parquet(found), titles, PRIORITY, replacing=("chart",))
    manifest, rejects = (BatchTable(spark, f"{out.rstrip('/')}/{name}", SCHEMA) for name in ("manifest", "rejects"))
    manifest.write(judged.where("outcome = 'accepted'"), batch_id)
    rejects.write(judged.where("outcome != 'accepted'"), batch_id)
    return manifest, rejects


def batch_upload_manifest(spark: SparkSession, base: str, batch_id: int = 1, out: str | None = None) -> DataFrame:
    """``(batch_id, source, href, filename, description)``: the batch's uploads from all sources, each name once."""
    manifest, _ = write_batch(spark, base, out or work_path(spark, "upload-batch"), batch_id)
    return manifest.read().where(F.col("batch_id") == batch_id).select("batch_id", "source", "href", "filename", "description")


def batch_upload_rejects(spark: SparkSession, base: str, batch_id: int = 1, out: str | None = None) -> DataFrame:
    """``(batch_id, source, item, filename, outcome)``: what the batch leaves out, with the reason."""
    _, rejects = write_batch(spark, base, out or work_path(spark, "upload-batch"), batch_id)
    return rejects.read().where(F.col("batch_id") == batch_id).select("batch_id", "source", "item", "filename", "outcome")

"""Photo ingest jobs: from photo API records to an upload manifest with every reject kept.

Cheap checks run first (licence, screening, names), digests last, as the per-record costs of
their inputs grow in that order. Every job reads the ``photo`` table once and keeps one row
per photo ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import curate, ingest, render
from ..sources import responses
from ..sources.catalog import Catalog

MANIFEST_COMMENT = "Batch upload of photos from the photo archive"


def prepared(photo: DataFrame) -> DataFrame:
    """Distinct photos with licence template, screening result, repaired and cleaned title,
    target file name and the posted time in milliseconds used to order the batch."""
    gated = ingest.gate_licences(ingest.distinct_records(photo))
    reason = ingest.first_failure(ingest.photo_screen_rules(F.col("reject_reason").isNull()))
    base = ingest.repair_title(F.col("title"), F.col("description"), F.col("owner.username"))
    return (gated.withColumn("reject_reason", reason)
            .withColumn("base", base)
            .withColumn("clean", ingest.rewrite_text("base"))
            .withColumn("filename", ingest.photo_filename(F.col("clean"), F.col("id")))
            .withColumn("order_ms", ingest.posted_millis(F.col("posted"))))


def gate_licences(spark: SparkSession, base: str) -> DataFrame:
    photos = ingest.distinct_records(Catalog(spark, base).photo)
    return ingest.gate_licences(photos).select("id", "template", "reject_reason")


def screen_photos(spark: SparkSession, base: str) -> DataFrame:
    return ingest.screen_photos(Catalog(spark, base).photo)


def repair_titles(spark: SparkSession, base: str) -> DataFrame:
    return prepared(Catalog(spark, base).photo).select("id", "base")


def rewrite_text(spark: SparkSession, base: str) -> DataFrame:
    return prepared(Catalog(spark, base).photo).select("id", "clean")


def build_photo_filenames(spark: SparkSession, base: str) -> DataFrame:
    return prepared(Catalog(spark, base).photo).select("id", "filename")


def exclude_known_names(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    named = prepared(cat.photo).select("id", "filename", "order_ms")
    return ingest.exclude_known_names(named, cat.wiki_page).select("id", "filename", "status")


def exclude_known_content(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    photos = prepared(cat.photo).select("id", "media_sha1", "order_ms")
    return ingest.exclude_known_content(photos, cat.image).select("id", "duplicate", "duplicate_of")


def normalize_dates(spark: SparkSession, base: str) -> DataFrame:
    photos = ingest.distinct_records(Catalog(spark, base).photo)
    return photos.select("id", ingest.taken_text(F.col("taken")).alias("taken_text"),
                         ingest.posted_date(F.col("posted")).alias("posted_date"))


def resolve_fields(spark: SparkSession, base: str) -> DataFrame:
    photos = ingest.distinct_records(Catalog(spark, base).photo)
    return photos.select("id", ingest.first_present_description(F.col("description"), F.col("sets"))
                         .alias("description"))


def clean_markup(spark: SparkSession, base: str) -> DataFrame:
    photos = ingest.distinct_records(Catalog(spark, base).photo).where(F.col("description").isNotNull())
    return photos.select("id", ingest.clean_markup("description").alias("clean_description"))


def assemble_records(spark: SparkSession, base: str) -> DataFrame:
    """One wide record for each photo that the raw API answers describe."""
    return responses.assemble_records(Catalog(spark, base).photo_response)


def unusable_photo_answers(spark: SparkSession, base: str) -> DataFrame:
    """API answers about photos that failed or are malformed, with the reason."""
    return responses.unusable_answers(Catalog(spark, base).photo_response)


def exclude_known_photo_ids(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return ingest.photo_id_mentions(cat.photo, cat.wiki_page, cat.page_text, cat.new_page)


def outcomes(cat: Catalog) -> DataFrame:
    """``(id, filename, outcome, duplicate_of)`` for every distinct photo."""
    photos = prepared(cat.photo)
    names = ingest.exclude_known_names(photos.select("id", "filename", "order_ms"), cat.wiki_page)
    content = ingest.exclude_known_content(photos.select("id", "media_sha1", "order_ms"), cat.image)
    outcome = F.coalesce(F.col("reject_reason"),
                         F.when(F.col("status") != "new", F.col("status")),
                         F.when(F.col("duplicate"), F.lit("content_duplicate")),
                         F.lit("accepted"))
    return (photos.join(names.select("id", "status"), "id")
            .join(content.select("id", "duplicate", "duplicate_of"), "id", "left")
            .select("id", "filename", outcome.alias("outcome"), "duplicate_of"))


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    return ingest.run_summary(outcomes(Catalog(spark, base)))


def render_descriptions(spark: SparkSession, base: str) -> DataFrame:
    """``(id, filename, description)``: the description page of every accepted photo."""
    cat = Catalog(spark, base)
    photos = prepared(cat.photo)
    accepted = outcomes(cat).where(F.col("outcome") == "accepted").select("id")
    cats = curate.suggest_categories(cat.photo, cat.wiki_page, cat.page_text)
    return (photos.join(accepted, "id", "left_semi").join(cats, "id", "left")
            .select("id", "filename", render.photo_description().alias("description")))


def photo_ingest_manifest(spark: SparkSession, base: str, batch_id: int = 1) -> DataFrame:
    """``(batch_id, id, source, filename, description, comment, outcome)`` for every photo.

    Accepted photos carry their original-size URL as ``source`` and a rendered description; a photo whose
    id some catalog file mentions is rejected as ``known_id``;
    rejected ones keep their reason in ``outcome`` and have neither, so a run's manifest
    accounts for every listed photo.
    """
    cat = Catalog(spark, base)
    photos = prepared(cat.photo)
    cats = curate.suggest_categories(cat.photo, cat.wiki_page, cat.page_text)
    accepted = F.col("outcome") == "accepted"
    known = exclude_known_photo_ids(spark, base).where("NOT keep").select("id", F.lit("known_id").alias("mentioned"))
    judged = (outcomes(cat).select("id", "outcome").join(known, "id", "left")
              .select("id", F.when(accepted, F.coalesce("mentioned", "outcome")).otherwise(F.col("outcome")).alias("outcome")))
    return (photos.join(judged, "id").join(cats, "id", "left")
            .select(F.lit(batch_id).cast("long").alias("batch_id"), "id",
                    F.when(accepted, F.get(F.col("sizes"), F.size("sizes") - 1)["source"]).alias("source"),
                    "filename",
                    F.when(accepted, render.photo_description()).alias("description"),
                    F.lit(MANIFEST_COMMENT).alias("comment"), "outcome"))

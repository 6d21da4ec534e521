"""Artwork-to-entity jobs and the upload failure triage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import entities, ingest
from ..session import work_path
from ..sources.catalog import Catalog
from .curation import written_plan

DIR_REGEX = "^0[0-4]"
AS_OF = dt.date(2027, 1, 1)


def read_json_tree(spark: SparkSession, base: str, dir_regex: str = DIR_REGEX) -> DataFrame:
    artwork = Catalog(spark, base).artwork
    return artwork.where(entities.in_json_tree(F.col("file_path"), dir_regex)).select("file_path", "acno")


def screen_artworks(spark: SparkSession, base: str) -> DataFrame:
    return entities.screen_artworks(Catalog(spark, base).artwork).select("file_path", "acno", "reject_reason")


def normalize_case(spark: SparkSession, base: str) -> DataFrame:
    return Catalog(spark, base).artwork.select("file_path", entities.title_case("title").alias("title_case"))


def last_per_key(spark: SparkSession, base: str) -> DataFrame:
    return entities.last_per_key(Catalog(spark, base).entity)


def upsert_entities(spark: SparkSession, base: str, as_of: dt.date = AS_OF, out: str | None = None) -> DataFrame:
    """Accepted artworks with their entities. Writes the next entity snapshot, which adds the new ones, to ``out``."""
    cat = Catalog(spark, base)
    upserted = written_plan(entities.upsert_entities(cat.artwork, cat.entity), "upserted-artworks")
    no_claims = entities.missing_claims(upserted, cat.entity, as_of).where(F.lit(False))
    entities.next_snapshot(cat.entity, upserted, no_claims, as_of).write.parquet(out or f"{work_path(spark, 'entities')}/snapshot")
    return upserted.drop("url")


def missing_claims(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    cat = Catalog(spark, base)
    upserted = entities.upsert_entities(cat.artwork, cat.entity)
    return entities.missing_claims(upserted, cat.entity, as_of).drop("entity_id")


def sync(artwork: DataFrame, entity: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """The next entity store snapshot after upserting the artworks and completing their claims."""
    upserted = entities.upsert_entities(artwork, entity)
    added = entities.missing_claims(upserted, entity, as_of)
    return entities.next_snapshot(entity, upserted, added, as_of)


def artwork_entity_sync(spark: SparkSession, base: str, dir_regex: str | None = None,
                        as_of: dt.date = AS_OF) -> DataFrame:
    """Whole job over the JSON records, or those under matching directories: the next entity snapshot."""
    cat = Catalog(spark, base)
    landed = cat.artwork.where(entities.in_json_tree(F.col("file_path"), dir_regex or ""))
    return sync(landed, cat.entity, as_of)


def write_entity_snapshot(spark: SparkSession, base: str, out: str, as_of: dt.date = AS_OF) -> str:
    artwork_entity_sync(spark, base, as_of=as_of).write.parquet(out)
    return out


def triage_failures(spark: SparkSession, base: str) -> DataFrame:
    attempts = Catalog(spark, base).upload_attempt
    return ingest.triage_failures(attempts).select("batch_id", "filename", "attempt", "attempted_at", "action", "wait_s")

"""Artwork records to entities: screening, accession cache, upsert, missing claims, next snapshot.

The entity store is a table of ``(entity_id, accession, labels, descriptions, claims, modified)``
with claims as an array of structs. Matching is an equi-join on accession number; new entity
IDs are derived from the accession number alone, so they are stable across reruns and never
depend on which other records are in the batch.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import col

COLLECTION = "Q_collection_aldwyn"
LOCATION = "Q_collection_aldwyn"
PAINTING = "Q_painting"
P_ACCESSION, P_COLLECTION, P_LOCATION, P_TYPE = "P217", "P195", "P276", "P31"
# Words left in lower case when they are not the first word of a title.
SMALL_WORDS = ("a", "an", "and", "at", "by", "for", "in", "near", "of", "on", "the", "to")
# Word prefixes that mark an acronym, kept exactly as written.
ACRONYMS = ("HMS", "RNLI", "UK")
# Description of a painting by an artist, per language.
PAINTING_BY = (("en", "painting by "), ("nl", "schilderij van "), ("sv", "målning av "))


def in_json_tree(file_path: Column, dir_regex: str) -> Column:
    """A ``.json`` file whose last or second-to-last directory matches ``dir_regex``."""
    parts = F.split(file_path, "/")
    last_dir = F.when(F.size(parts) >= 2, F.element_at(parts, -2))
    second_dir = F.when(F.size(parts) >= 3, F.element_at(parts, -3))
    hit = F.coalesce(last_dir.rlike(dir_regex), F.lit(False)) | F.coalesce(second_dir.rlike(dir_regex), F.lit(False))
    return hit & F.element_at(parts, -1).endswith("json")


def read_json_tree(spark: SparkSession, path: str, dir_regex: str, schema) -> DataFrame:
    """One record per JSON file under ``path`` whose directory matches ``dir_regex``.

    Spark lists and reads the files; the directory test runs on each file's path from the
    hidden ``_metadata`` column, so no listing passes through the driver's Python.
    """
    df = (spark.read.schema(schema).option("multiLine", True).option("recursiveFileLookup", True)
          .option("pathGlobFilter", "*json").json(path))
    return (df.withColumn("file_path", F.col("_metadata.file_path"))
            .where(in_json_tree(F.col("file_path"), dir_regex)))


def screen_artworks(artwork: DataFrame) -> DataFrame:
    """Adds ``reject_reason``: no_artist, no_medium, medium (not oil or watercolour), title."""
    medium_ok = (F.col("medium").contains("Oil") | F.col("medium").contains("oil")
                 | F.col("medium").contains("Watercolour") | F.col("medium").contains("watercolour"))
    reason = (F.when(F.col("all_artists").isNull(), F.lit("no_artist"))
              .when(F.col("medium").isNull(), F.lit("no_medium"))
              .when(~medium_ok, F.lit("medium"))
              .when(F.col("title").contains("known"), F.lit("title")))
    return artwork.withColumn("reject_reason", reason)


def title_case(c, small=SMALL_WORDS, acronyms=ACRONYMS) -> Column:
    """Word-by-word case: acronyms kept, small words after the first lowered, other words keep
    their first character and lower the rest. Words are split on single spaces and kept in place."""
    words = F.split(col(c), " ", -1)

    def keep(w: Column) -> Column:
        return reduce(lambda a, b: a | b, [w.startswith(a) for a in acronyms])

    def one(w: Column, i: Column) -> Column:
        return (F.when(keep(w), w)
                .when((i > 0) & F.lower(w).isin(*small), F.lower(w))
                .otherwise(F.concat(F.substring(w, 1, 1), F.lower(F.substring(w, 2, 1 << 30)))))

    return F.array_join(F.transform(words, one), " ")


def collection_claims(entity: DataFrame, collection: str = COLLECTION) -> DataFrame:
    """``(entity_id, accession, modified)`` for every accession claim of entities in the collection."""
    members = entity.where(F.exists("claims", lambda c: (c["property"] == P_COLLECTION) & (c["value"] == collection)))
    return members.select("entity_id", "modified", F.explode(F.filter("claims", lambda c: c["property"] == P_ACCESSION))
                          .alias("c")).select("entity_id", F.col("c.value").alias("accession"), "modified")


def last_per_key(entity: DataFrame, collection: str = COLLECTION) -> DataFrame:
    """``(accession, entity_id, n_entities)``: the latest-modified entity per accession number
    (ties to the largest ID) and how many distinct entities carry it."""
    return (collection_claims(entity, collection).groupBy("accession")
            .agg(F.max(F.struct("modified", "entity_id")).alias("_last"),
                 F.count_distinct("entity_id").alias("n_entities"))
            .select("accession", F.col("_last.entity_id").alias("entity_id"), "n_entities"))


def new_entity_id(key: Column, namespace: str = "artwork-entity") -> Column:
    """``Q`` and 20 digits from a 63-bit hash of the key: stable across runs and independent of
    other rows. Existing IDs are shorter, so a new ID cannot equal one of them."""
    h = F.xxhash64(F.lit(namespace), key).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    return F.concat(F.lit("Q1"), F.lpad(h.cast("string"), 19, "0"))


def upsert_entities(artwork: DataFrame, entity: DataFrame, collection: str = COLLECTION) -> DataFrame:
    """``(acno, entity_id, is_new, label, description_en, description_nl, description_sv, url)``.

    Accepted records, one per accession number (the smallest file path wins), matched to the
    accession cache; unmatched ones get a new entity with label and descriptions.
    """
    accepted = screen_artworks(artwork).where(F.col("reject_reason").isNull())
    records = (accepted.groupBy("acno")
               .agg(F.min(F.struct("file_path", "title", "all_artists", "url")).alias("r"))
               .select("acno", "r.*"))
    cache = last_per_key(entity, collection).select(F.col("accession").alias("acno"), F.col("entity_id").alias("_known"))
    joined = records.join(cache, "acno", "left")
    is_new = F.col("_known").isNull()
    artist = F.col("all_artists")
    descs = [F.when(is_new & (artist != ""), F.concat(F.lit(prefix), artist)).alias(f"description_{lang}")
             for lang, prefix in PAINTING_BY]
    return joined.select("acno", F.coalesce("_known", new_entity_id(F.col("acno"))).alias("entity_id"),
                         is_new.alias("is_new"), F.when(is_new, F.col("title")).alias("label"), *descs, "url")


def missing_claims(upserted: DataFrame, entity: DataFrame, as_of: dt.date, location: str = LOCATION,
                   kind: str = PAINTING) -> DataFrame:
    """``(acno, entity_id, property, value, ref_url, retrieved)`` for location and type claims the
    entity lacks; a new entity lacks both."""
    wanted = upserted.select("acno", "entity_id", "url", F.explode(F.array(
        F.struct(F.lit(P_LOCATION).alias("property"), F.lit(location).alias("value")),
        F.struct(F.lit(P_TYPE).alias("property"), F.lit(kind).alias("value")))).alias("w")).select(
        "acno", "entity_id", "url", "w.*")
    present = (entity.select("entity_id", F.explode("claims").alias("c"))
               .select("entity_id", F.col("c.property").alias("property")).distinct())
    return (wanted.join(present, ["entity_id", "property"], "left_anti")
            .select("acno", "entity_id", "property", "value", F.col("url").alias("ref_url"),
                    F.lit(as_of).cast("date").alias("retrieved")))


def _claim(prop, value, qualifier, ref_url, retrieved) -> Column:
    return F.struct(F.lit(prop).alias("property"), value.alias("value"), qualifier.alias("qualifier"),
                    ref_url.alias("ref_url"), retrieved.alias("retrieved"))


def next_snapshot(entity: DataFrame, upserted: DataFrame, added: DataFrame, as_of: dt.date,
                  collection: str = COLLECTION) -> DataFrame:
    """The entity store after the run: new entities created, added claims appended, rest unchanged."""
    day = F.lit(as_of).cast("date")
    stamp = F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp")
    # An entity known under several accession numbers gets each claim once.
    once = (added.groupBy("entity_id", "property").agg(F.min(F.struct("value", "ref_url", "retrieved")).alias("c"))
            .select("entity_id", "property", "c.*"))
    extra = (once.groupBy("entity_id")
             .agg(F.sort_array(F.collect_list(F.struct("property", "value", F.lit(None).cast("string").alias("qualifier"),
                                                       "ref_url", "retrieved"))).alias("_add")))
    new = upserted.where("is_new").select(
        "entity_id", F.col("acno").alias("accession"),
        F.array(F.struct(F.lit("en").alias("lang"), F.col("label").alias("text"))).alias("labels"),
        F.filter(F.array(*[F.struct(F.lit(lang).alias("lang"), F.col(f"description_{lang}").alias("text"))
                           for lang, _ in PAINTING_BY]), lambda d: d["text"].isNotNull()).alias("descriptions"),
        F.array(_claim(P_ACCESSION, F.col("acno"), F.lit(collection), F.col("url"), day),
                _claim(P_COLLECTION, F.lit(collection), F.lit(None).cast("string"), F.col("url"), day)).alias("claims"),
        stamp.alias("modified"))
    existing = (entity.join(extra, "entity_id", "left")
                .select("entity_id", "accession", "labels", "descriptions",
                        F.when(F.col("_add").isNull(), F.col("claims"))
                        .otherwise(F.concat("claims", "_add")).alias("claims"),
                        F.when(F.col("_add").isNull(), F.col("modified")).otherwise(stamp).alias("modified")))
    new_full = (new.join(extra, "entity_id", "left")
                .select("entity_id", "accession", "labels", "descriptions",
                        F.concat("claims", F.coalesce("_add", F.array().cast(new.schema["claims"].dataType)))
                        .alias("claims"), "modified"))
    return existing.unionByName(new_full)

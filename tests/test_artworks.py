import datetime as dt

import pytest
from pyspark.sql import functions as F

from comparing import assert_same
from curatorium.operators import entities
from curatorium.plans import artworks, artworks_sql
from curatorium.sources.catalog import SCHEMAS, Catalog

CASES = ["read_json_tree", "screen_artworks", "last_per_key", "missing_claims", "normalize_case", "triage_failures"]


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, base, duck, name):
    assert_same(getattr(artworks, name)(spark, base), duck, getattr(artworks_sql, name.upper() + "_SQL"))


def test_new_ids_unique_stable_and_second_run_adds_nothing(spark, base, tmp_path):
    first = artworks.upsert_entities(spark, base)
    again = artworks.upsert_entities(spark, base)
    rows = {r.acno: r for r in first.collect()}
    assert {r.acno: r.entity_id for r in again.collect()} == {a: r.entity_id for a, r in rows.items()}
    new_ids = [r.entity_id for r in rows.values() if r.is_new]
    existing = {r.entity_id for r in spark.read.parquet(f"{base}/entity.parquet").select("entity_id").collect()}
    assert new_ids and len(set(new_ids)) == len(new_ids) and not set(new_ids) & existing
    assert all(i.startswith("Q") and i[1:].isdigit() for i in new_ids)
    cat_art = spark.read.schema(SCHEMAS["artwork"]).parquet(f"{base}/artwork.parquet")
    cat_ent = spark.read.schema(SCHEMAS["entity"]).parquet(f"{base}/entity.parquet")
    snap = str(tmp_path / "entity")
    artworks.sync(cat_art, cat_ent).write.parquet(snap)
    nxt = spark.read.schema(SCHEMAS["entity"]).parquet(snap)
    up2 = entities.upsert_entities(cat_art, nxt)
    assert up2.where("is_new").count() == 0
    assert entities.missing_claims(up2, nxt, dt.date(2027, 1, 1)).count() == 0
    assert nxt.count() == cat_ent.count() + len(new_ids)


def test_title_case_rules(spark):
    df = spark.createDataFrame([("the HMS victory AT dawn",), ("UKULELE of THE sea",), ("Élan  vital",)], "t string")
    got = [r.x for r in df.select(entities.title_case("t").alias("x")).collect()]
    assert got == ["the HMS victory at dawn", "UKULELE of the sea", "Élan  vital"]


def test_screen_order(spark):
    rows = [("A1", "Title not known", "", None, None, "u", "a/1.json"),
            ("A2", "t", None, None, "Oil", "u", "a/2.json"),
            ("A3", "t", "x", None, "bronze", "u", "a/3.json"),
            ("A4", "Not known", "x", None, "Oil on canvas", "u", "a/4.json"),
            ("A5", "Harbour", "x", None, "watercolour", "u", "a/5.json")]
    df = spark.createDataFrame(rows, SCHEMAS["artwork"])
    got = {r.acno: r.reject_reason for r in entities.screen_artworks(df).collect()}
    assert got == {"A1": "no_medium", "A2": "no_artist", "A3": "medium", "A4": "title", "A5": None}


def test_written_snapshot_holds_the_new_entities(spark, small_base, tmp_path):
    out = str(tmp_path / "entities")
    new = artworks.upsert_entities(spark, small_base, out=out).where("is_new")
    snapshot = spark.read.parquet(out)
    assert new.count() > 0 and new.join(snapshot, "entity_id", "left_anti").isEmpty()
    assert snapshot.count() == Catalog(spark, small_base).entity.count() + new.count()
    assert entities.upsert_entities(Catalog(spark, small_base).artwork, snapshot).where("is_new").isEmpty()

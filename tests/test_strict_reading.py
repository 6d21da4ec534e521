"""Bodies that are broken on purpose, and rows that earlier readings lost or doubled."""

import datetime as dt

from comparing import table_df
from pyspark.sql import functions as F

from curatorium.operators import entities, ingest
from curatorium.operators.scope import requested_depth
from curatorium.sources import api
from curatorium.sources.payloads import single_root, usage_from_xml

T0 = dt.datetime(2024, 1, 1)


def pages(spark, source, bodies):
    return table_df(spark, "payload", [(f"u{k}", source, 1, b, T0) for k, b in enumerate(bodies)])


def test_only_one_valid_json_object_counts(spark):
    good = '{"page": "1", "recordings": [{"id": "7"}]}'
    parsed = api.parse_recording_pages(pages(spark, "recordings", [good, good + " x", good + "," + good, good.replace('"', "'"), good[:-3], None]))
    assert [(r.url, r.page, r.ref) for r in api.explode_recordings(parsed).collect()] == [("u0", 1, "7")]
    assert {r.url for r in api.recording_quarantine(parsed).collect()} == {"u1", "u2", "u3", "u4", "u5"}


def test_only_one_xml_root_counts(spark):
    good = '<usage><category name="c"/><images><image name="a.jpg" usage="3"/></images></usage>'
    bodies = [good, "<?xml version='1.0'?>\n" + good + "\n<!-- end -->\n", good + "text", good + "<b/>", good + good, good[:-4], "", None]
    assert sorted(r.url for r in usage_from_xml(pages(spark, "usage", bodies)).collect()) == ["u0", "u1"]
    assert [r.ok for r in spark.createDataFrame([(b,) for b in bodies], "body string").select(single_root("body").alias("ok")).collect()][2:5] == [False] * 3


def test_huge_requested_depth_is_the_largest(spark):
    rows = spark.createDataFrame([("recursive 99999999999999999999",), ("recursive 3",), (None,)], "r string")
    assert [r.d for r in rows.select(requested_depth(F.col("r")).alias("d")).collect()] == [6, 3, 0]


def test_recordings_without_an_id_stay(spark):
    rows = spark.createDataFrame([("u", 1, 1, None), ("u", 1, 2, None), ("u", 1, 3, "5"), ("u", 1, 4, "5")], "url string, page int, position int, ref string")
    kept = ingest.exclude_known_recording_ids(rows, table_df(spark, "wiki_page", [])).collect()
    assert sorted((r.position, r.keep) for r in kept) == [(1, True), (2, True), (3, True), (4, False)]


def test_entity_with_two_numbers_gets_each_claim_once(spark):
    entity = table_df(spark, "entity", [("Q1", "N1", [], [], [], T0)])
    added = spark.createDataFrame([("N1", "Q1", "P31", "Q33", "a", T0.date()), ("N2", "Q1", "P31", "Q33", "b", T0.date())],
                                  "acno string, entity_id string, property string, value string, ref_url string, retrieved date")
    upserted = spark.createDataFrame([], "acno string, entity_id string, is_new boolean, label string, description_en string, description_nl string, description_sv string, url string")
    assert [c.property for c in entities.next_snapshot(entity, upserted, added, T0.date()).first().claims] == ["P31"]

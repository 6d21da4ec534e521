import datetime as dt

from pyspark.sql import functions as F

from comparing import assert_same
from curatorium.operators import render
from curatorium.plans import catalog, catalog_sql, dashboard
from curatorium.sources import payloads
from curatorium.sources.catalog import SCHEMAS

T0 = dt.datetime(2024, 1, 1)


def test_catalog_validation_matches_reference(spark, base, duck):
    assert_same(catalog.catalog_load_validate(spark, base), duck, catalog_sql.CATALOG_LOAD_VALIDATE_SQL)


def test_usage_xml_latest_fetch_top_k_and_malformed(spark):
    images = "".join(f'<image name="f{i}.jpg" usage="{i}"/>' for i in range(30))
    rows = [("u1", "usage", 1, f"<results><images>{images}</images></results>", T0),
            ("u1", "usage", 1, '<results><images><image name="old.jpg" usage="1"/></images></results>',
             T0 - dt.timedelta(days=1)),
            ("u2", "usage", 1, '<results><images><image name="a &amp; b.jpg" usage="many"/>', T0),
            ("u3", "usage", 1, '<results><images><image name="x.jpg" usage="7"/><image name="y.jpg"/></images>'
                               '</results>', T0),
            ("u4", "feed", 1, "<results/>", T0)]
    got = payloads.usage_from_xml(spark.createDataFrame(rows, SCHEMAS["payload"])).collect()
    u1 = sorted((r.position, r.name, r.usage) for r in got if r.url == "u1")
    assert len(u1) == 24 and u1[0] == (1, "f0.jpg", 0) and u1[-1] == (24, "f23.jpg", 23)
    assert {r.url for r in got} == {"u1", "u3"}
    assert sorted((r.position, r.name, r.usage) for r in got if r.url == "u3") == [(1, "x.jpg", 7), (2, "y.jpg", None)]


def test_carry_over_keeps_old_categories_by_whole_name(spark):
    df = spark.createDataFrame([("new\n[[Category:Water pumps]]", "old\n[[Category:Water]]\n[[Category:Water_pumps]]"),
                                ("new", None)], "new string, old string")
    got = [r.t for r in df.select(render.carry_over_categories(F.col("new"), F.col("old")).alias("t")).collect()]
    assert got == ["new\n[[Category:Water pumps]]\n[[Category:Water]]", "new"]


def test_reports_have_pages_and_short_reports_keep_old_page(spark, base):
    texts = dashboard.render_reports(spark, base)
    per_project = {r.project: r["count"] for r in texts.groupBy("project").count().collect()}
    assert set(per_project.values()) == {7}
    plan = dashboard.publish_reports(spark, base, min_rows={"most_edited": 10 ** 9})
    actions = {(r.report, r.action) for r in plan.collect()}
    assert ("most_edited", "keep") in actions and all(a != "keep" for rep, a in actions if rep != "most_edited"
                                                      and rep != "usage")
    kept = plan.where("action = 'keep'").where(F.col("new_text").isNotNull())
    assert kept.count() == 0

import datetime as dt

from comparing import assert_same, spark_rows, table_df
from curatorium.operators import dedup, reports
from curatorium.plans import dashboard, dashboard_sql, duplicates, duplicates_sql

JAN, MAR = dt.datetime(2024, 1, 31, 23, 59), dt.datetime(2024, 3, 1)


def test_history_matches_reference(spark, base, duck):
    assert_same(dashboard.project_history(spark, base), duck, dashboard_sql.PROJECT_HISTORY_SQL)


def test_merge_plan_matches_reference(spark, base, duck):
    assert_same(duplicates.duplicate_merge_plan(spark, base), duck, duplicates_sql.DUPLICATE_MERGE_PLAN_SQL)


def test_quiet_months_and_returning_editors(spark):
    members = spark.createDataFrame([("p", 1, 6, "A.jpg"), ("q", 1, 6, "A.jpg"), ("r", 2, 6, "B.jpg")],
                                    "project string, page_id long, page_namespace int, page_title string")
    image = table_df(spark, "image", [("A.jpg", 1, 1, 1, "aa", "image/jpeg", None, None, JAN)])
    revision = table_df(spark, "revision", [(1, 1, JAN, "ann", None, False), (1, 1, JAN, "ann", None, False), (2, 1, MAR, "ann", None, False),
                                            (3, 1, MAR, "Bot1", None, False), (4, 1, MAR, None, None, False), (5, 1, MAR, "bea", None, False)])
    months = [(dt.date(2024, 1, 1), 1, 1, 1, 1, 1), (dt.date(2024, 2, 1), 0, 1, 0, 0, 0), (dt.date(2024, 3, 1), 0, 1, 2, 2, 1)]
    assert spark_rows(reports.project_history(members, image, revision)) == [(p, *m) for p in "pq" for m in months]


def test_copies_redirect_and_pass_on_their_categories(spark):
    merged = spark.createDataFrame([("B.jpg", "A.jpg", 0, ["X", "Y"]), ("C.jpg", "A.jpg", 0, ["X"]), ("D.jpg", "A.jpg", 0, [])],
                                   "filename string, keep string, n_uses long, categories array<string>")
    pages = table_df(spark, "wiki_page", [(i, 6, f"{t}.jpg", False, 1, JAN) for i, t in enumerate("ABC")])
    edits = {r.page_id: r.new_text for r in dedup.merge_edits(merged, pages, table_df(spark, "page_text", [(0, "Text", None)])).collect()}
    assert edits == {0: "Text\n[[Category:X]]\n[[Category:Y]]", 1: "#REDIRECT [[File:A.jpg]]", 2: "#REDIRECT [[File:A.jpg]]"}

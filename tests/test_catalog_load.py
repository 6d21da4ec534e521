import datetime as dt

from comparing import table_df
from curatorium.operators import validate

T0 = dt.datetime(2020, 1, 1)


def test_each_distinct_row_is_judged_and_counted_once(spark):
    pages = table_df(spark, "wiki_page", [(1, 6, "A.jpg", False, 1, T0)])
    links = table_df(spark, "categorylinks", [(1, "C", "file", T0)] * 3 + [(2, "C", "file", T0)] * 2 + [(1, "D", "file", T0)])
    checked = validate.check_table("categorylinks", links, pages)
    assert {(r.cl_from, r.cl_to, r.copies, r.reason) for r in checked.collect()} == {
        (1, "C", 3, None), (1, "D", 1, None), (2, "C", 2, "missing_page")}
    assert tuple(validate.table_counts("categorylinks", checked).first()) == ("categorylinks", 6, 3, 1, 2)

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comparing import assert_same, table_df
from curatorium.operators import ingest
from curatorium.plans import photos, photos_sql

CASES = ["gate_licences", "screen_photos", "repair_titles", "rewrite_text", "build_photo_filenames",
         "exclude_known_names", "exclude_known_content", "normalize_dates", "resolve_fields", "clean_markup",
         "run_summary"]


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, base, duck, name):
    assert_same(getattr(photos, name)(spark, base), duck, getattr(photos_sql, name.upper() + "_SQL"))


def _photo(i, **kw):
    row = dict(id=str(i), license="4", originalformat="jpg", title="A title", description=None,
               taken="2020-05-01 10:00:00", posted=1_600_000_000, url="u", owner=("n", "user_x", None),
               sizes=[], tags=[], sets=[], pools=[], latitude=None, longitude=None, media_sha1=None)
    row.update(kw)
    return tuple(row.values())


def test_title_repair_and_names(spark):
    rows = [_photo(1, title="IMG_0042", description="Harbour at dusk\nmore"),
            _photo(2, title="IMG_0042", description=None),
            _photo(3, title=None, description="SONY DSC"),
            _photo(4, title="x" * 201),
            _photo(5, title=("word " * 40) + "tail end"),
            _photo(6, title="a/b|c [d] && e --- f"),
            _photo(7, title="Good title")]
    df = photos.prepared(table_df(spark, "photo", rows))
    got = {r.id: (r.base, r.filename) for r in df.collect()}
    assert got["1"] == ("Harbour at dusk", "Harbour at dusk (1).jpg")
    assert got["2"] == ("user_x", "user_x (2).jpg")
    assert got["3"][0] == "user_x"
    assert got["4"][1] == "Photo (4).jpg"
    assert len(got["5"][1]) <= 200 + len(" (5).jpg") and got["5"][1].endswith("word (5).jpg")
    assert got["6"][1] == "a-b-c (d) &and e - f (6).jpg"


def test_dates_and_posted_units(spark):
    rows = [_photo(1, taken="2019-00-01 00:00:00", posted=1_600_000_000_000),
            _photo(2, taken="2019-03-04 00:00:00", posted=86_399),
            _photo(3, taken="garbage", posted=0),
            _photo(4, taken="2019-13-40 10:00:00", posted=1)]
    df = table_df(spark, "photo", rows).select("id", ingest.taken_text(F.col("taken")).alias("t"),
                                              ingest.posted_date(F.col("posted")).alias("d"))
    got = {r.id: (r.t, r.d) for r in df.collect()}
    assert got == {"1": ("2019", dt.date(2020, 9, 13)), "2": ("2019-03-04", dt.date(1970, 1, 1)),
                   "3": (None, dt.date(1970, 1, 1)), "4": (None, dt.date(1970, 1, 1))}


def test_licence_gate_and_screen_order(spark):
    rows = [_photo(1, license="10"), _photo(2, license=""), _photo(3, title="Group Invite: x", originalformat="png"),
            _photo(4, originalformat=None), _photo(4, originalformat=None)]
    df = table_df(spark, "photo", rows)
    gated = {r.id: (r.template, r.reject_reason) for r in ingest.gate_licences(df).collect()}
    assert gated["1"] == ("{{PD-user|1=user_x}}", None) and gated["2"] == (None, "licence")
    screened = {r.id: r.reject_reason for r in ingest.screen_photos(df).collect()}
    assert screened == {"1": None, "2": "licence", "3": "group_invite", "4": "format"}

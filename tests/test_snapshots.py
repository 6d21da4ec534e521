"""Versioned page texts and whole curation runs on hand-written pages."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comparing import table_df
from curatorium.operators import dedup, snapshots
from curatorium.plans import curation

T0 = dt.datetime(2020, 1, 1)
PLAN = "page_id long, new_text string, comment string"


def texts_of(store):
    return {r.page_id: (r.text, r.redirect_to) for r in store.read().collect()}


def test_only_buckets_with_edits_are_written_again(spark, tmp_path):
    pages = [(k, f"text {k}", "Elsewhere" if k == 5 else None) for k in range(300)] + [(400, None, None)]
    revision = table_df(spark, "revision", [(70, 1, T0, "u", None, False)])
    store = snapshots.create(table_df(spark, "page_text", pages), str(tmp_path / "store"))
    assert texts_of(store) == {k: (t, r) for k, t, r in pages}
    plan = spark.createDataFrame([(5, "new 5", "first"), (6, "text 6", "same"), (900, "created", "first")], PLAN)
    nxt = store.apply(plan, revision, T0, "Tester")
    assert texts_of(nxt) == {k: (t, r) for k, t, r in pages} | {5: ("new 5", "Elsewhere"), 900: ("created", None)}
    assert 1 <= sum(w == 1 for w in nxt.places) <= 3
    rows = nxt.revisions().collect()
    assert {(r.rev_page, r.rev_comment, r.rev_user_text, r.rev_timestamp) for r in rows} == {(5, "first", "Tester", T0), (900, "first", "Tester", T0)}
    assert min(r.rev_id for r in rows) > 70
    last = nxt.apply(spark.createDataFrame([(5, "newer 5", "second")], PLAN), revision, T0, "Tester")
    ids = [r.rev_id for r in last.revisions().collect()]
    assert len(ids) == len(set(ids)) == 3
    assert texts_of(snapshots.load(spark, str(tmp_path / "store")))[5] == ("newer 5", "Elsewhere")
    assert texts_of(snapshots.load(spark, str(tmp_path / "store"), version=1))[5] == ("new 5", "Elsewhere")
    assert texts_of(store)[5] == ("text 5", "Elsewhere")
    same = last.apply(spark.createDataFrame([], PLAN), revision, T0, "Tester")
    assert texts_of(same) == texts_of(last) and same.revisions().count() == 3


@pytest.fixture
def catalog(spark, tmp_path):
    """A small invented catalog: a JPEG and TIFF pair that is relicensed, synced, deduced and tagged as a duplicate."""
    text = "Survey Office {{PD-Gov-Generic}}\n''Old mill; north''"
    tables = {
        "wiki_page": [(1, 6, "Ship_(N12).jpg", False, 1, T0), (2, 6, "Ship_(N12)_original.tif", False, 1, T0), (3, 6, "Copy.jpg", False, 1, T0), (4, 6, "Bare.jpg", False, 1, T0)],
        "page_text": [(1, text, None), (2, "tiff [[Category:A]] [[Category:B]] [[Category:C]]", None), (3, "copy [[Category:A]] [[Category:B]] [[Category:C]]", None), (4, None, None)],
        "categorylinks": [(1, "PD-Gov-Generic", "file", T0), (2, "Ships", "file", T0)],
        "revision": [(9, 1, T0, "u", None, False)],
        "image": [(n, 9, 9, 9, "a" * 40, "image/jpeg", 77, 1, T0) for n in ("Ship_(N12).jpg", "Copy.jpg", "Bare.jpg")],
    }
    for name, rows in tables.items():
        table_df(spark, name, rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_a_page_keeps_the_edits_of_all_plans(spark, catalog):
    got = {r.page_id: (r.new_text, r.plans) for r in curation.curation_run(spark, catalog).collect()}
    plans = ["relicense_edit_plan", "sync_variant_categories", "deduce_categories", "duplicate_tag_plan"]
    tag = "\n[[Category:Exact_duplicates_by_hash|000000000000004d]]"
    assert got == {
        1: ("Survey Office {{PD-Gov-Survey}}\n''Old mill; north''\n[[Category:Coastal_Survey_Office_works]]\n[[Category:Ships]]\n[[Category:Old_mill]]" + tag, plans),
        2: ("tiff [[Category:A]] [[Category:B]] [[Category:C]]\n[[Category:PD-Gov-Generic]]", [plans[1]]),
        3: ("copy [[Category:A]] [[Category:B]] [[Category:C]]" + tag, [plans[3]])}


def test_a_short_history_stands_for_all_revisions(spark):
    rows = [(1, 1, T0, "u", "by first-run", False), (2, 1, T0, "u", "by first-run", False), (2, 2, T0, "u", "second-run, first-run", False),
            *((k, 3, T0, "u", None if k % 2 else "typo", False) for k in range(3, 90)), (4, 4, T0, "u", "second-run", False), (90, None, T0, "u", "first-run", False)]
    revision = table_df(spark, "revision", rows)
    history = dedup.marked_history(revision, ("first-run", "second-run"))
    assert history.count() == 5 and history.agg(F.max("rev_id")).first()[0] == 90
    pages = spark.createDataFrame([(k,) for k in (1, 2, 3, 4, 4, None)], "page_id long")
    for marker in ("first-run", "second-run"):
        left = [sorted(str(r.page_id) for r in dedup.exclude_processed(pages, past, marker).collect()) for past in (revision, history)]
        assert left[0] == left[1]
    assert dedup.marked_history(revision.limit(0), ("first-run",)).count() == 0


def test_relicensing_gives_the_same_revisions_again_and_then_none(spark, catalog, tmp_path):
    first, again = ([tuple(r) for r in curation.relicense_revisions(spark, catalog).collect()] for _ in range(2))
    assert first == again and [(r[1], r[3]) for r in first] == [(1, "RelicenseBot")] and first[0][0] > 9
    later = tmp_path / "later"
    for name in ("wiki_page", "categorylinks"):
        spark.read.parquet(f"{catalog}/{name}.parquet").write.parquet(str(later / f"{name}.parquet"))
    (spark.read.parquet(f"{catalog}/revision.parquet").union(curation.relicense_revisions(spark, catalog))).write.parquet(str(later / "revision.parquet"))
    (curation.apply_edits(spark, catalog).select("page_id", "text", F.lit(None).cast("string").alias("redirect_to"))).write.parquet(str(later / "page_text.parquet"))
    assert curation.relicense_revisions(spark, str(later)).count() == 0

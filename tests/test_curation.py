import datetime as dt

import pytest
from pyspark.sql import functions as F

from comparing import assert_same, table_df
from curatorium.operators import curate
from curatorium.plans import curation, curation_sql

CASES = ["match_licence_rules", "resolve_redirects", "exclude_processed", "relicense_edit_plan", "apply_edits",
         "pair_variants", "sync_variant_categories", "deduce_categories", "prune_subsumed", "suggest_categories"]


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, base, duck, name):
    assert_same(getattr(curation, name)(spark, base), duck, getattr(curation_sql, name.upper() + "_SQL"))


T0 = dt.datetime(2020, 1, 1)


def _catalog(spark, pages, texts, links, revs=()):
    return (table_df(spark, "wiki_page", [(i, ns, t, False, 1, T0) for i, ns, t in pages]),
            table_df(spark, "page_text", [(i, x, r) for i, x, r in texts]),
            table_df(spark, "categorylinks", [(f, to, "file", T0) for f, to in links]),
            table_df(spark, "revision", [(k, p, T0, "u", c, False) for k, (p, c) in enumerate(revs)]))


def test_relicense_second_run_is_empty(spark):
    doubled = "x Coastal Survey Office\n{{PD-Gov-Generic}}\n{{PD-Gov-Generic}}"
    pages, texts, links, revs = _catalog(
        spark,
        [(1, 6, "a.jpg"), (2, 6, "b.jpg"), (3, 6, "c.jpg"), (9, 10, "PD-Gov-Survey")],
        [(1, doubled, None), (2, "harbour BOARD {{PD-Gov-Generic}}", None),
         (3, "Survey Office {{PD-Gov-Generic}}", None), (9, "notice", None)],
        [(1, "PD-Gov-Generic"), (2, "PD-Gov-Generic"), (3, "PD-Gov-Generic")],
        [(3, "undo of relicense-run"), (3, None)])
    matched = curate.match_licence_rules(links, texts)
    assert {(r.page_id, r.priority) for r in matched.collect()} == {(1, 2), (2, 4), (3, 6)}
    resolved = curate.resolve_redirects(curate.rules_frame(spark), pages, texts)
    todo = matched.join(revs.where(F.col("rev_comment").contains("relicense-run"))
                        .select(F.col("rev_page").alias("page_id")), "page_id", "left_anti")
    plan = curate.relicense(todo.join(texts, "page_id").select("page_id", "text", "priority"), resolved)
    got = {r.page_id: r.new_text for r in plan.collect()}
    assert got[1] == "x Coastal Survey Office\n{{PD-Gov-Survey}}\n[[Category:Coastal_Survey_Office_works]]"
    assert got[2].endswith("[[Category:Harbour_board_works]]") and "{{PD-Gov-Harbours}}" in got[2]
    applied = curate.apply_edits(texts, plan)
    assert {r.page_id for r in applied.where("changed").collect()} == {1, 2}
    nxt = applied.select("page_id", "text", F.lit(None).cast("string").alias("redirect_to"))
    again = curate.match_licence_rules(links, nxt)
    assert [r.page_id for r in again.collect()] == [3]  # still tagged, but already processed once


def test_apply_edits_creates_and_skips_unchanged(spark):
    texts = table_df(spark, "page_text", [(1, "a", None), (2, "b", None)])
    plan = spark.createDataFrame([(2, "b", "c"), (3, "new", "c")], "page_id long, new_text string, comment string")
    got = {r.page_id: (r.text, r.changed) for r in curate.apply_edits(texts, plan).collect()}
    assert got == {1: ("a", False), 2: ("b", False), 3: ("new", True)}


def test_prune_subsumed_is_literal(spark):
    links = table_df(spark, "categorylinks", [(1, c, "file", T0) for c in ["Water", "Water_pumps", "W(a", "W(ater",
                                                                          "pumps", "Water_pumps_old"]])
    got = {(r.category, r.by) for r in curate.prune_subsumed(links).collect()}
    assert got == {("Water", "Water_pumps"), ("pumps", "Water_pumps"), ("Water_pumps", "Water_pumps_old"),
                   ("W(a", "W(ater")}


def test_prune_subsumed_equals_all_pairs_of_a_page(spark):
    cats = [f"C{i}" for i in range(80)] + ["C1_x", "xC7"]
    links = table_df(spark, "categorylinks", [(1, c, "file", T0) for c in cats])
    got = {(r.category, r.by) for r in curate.prune_subsumed(links).collect()}
    longer = {c: [b for b in cats if len(b) > len(c) and c in b] for c in cats}
    assert got == {(c, min(bs, key=lambda b: (len(b), b))) for c, bs in longer.items() if bs}


def test_deduce_rejects_and_spelling(spark):
    pages, texts, _, _ = _catalog(
        spark, [(1, 6, "a.jpg"), (2, 6, "b.jpg"), (3, 6, "c.jpg"), (4, 6, "d.jpg"), (5, 14, "Old_drug")],
        [(1, "''Old drug; 20 mg'' [[Category:X]]", None), (2, "no phrase", None),
         (3, "''Drug'' [[Category:Drug]]", None), (4, "'' ; x''", None), (5, "{{Category redirect|New_drug}}", None)],
        [])
    changes, rejects = curate.deduce_categories(pages, texts)
    assert {(r.page_id, r.category, r.category_exists) for r in changes.collect()} == {(1, "New_drug", False)}
    assert {(r.page_id, r.reject_reason) for r in rejects.collect()} == {(2, "no_italic_phrase"), (4, "empty_name")}


def test_sync_second_run_is_empty(spark):
    pages, texts, links, _ = _catalog(
        spark, [(1, 6, "Ship_(N12).jpg"), (2, 6, "Ship_(N12)_original.tif"), (3, 6, "Ship_(N12)_original.tiff"),
                (7, 14, "Hidden")],
        [(7, "__HIDDENCAT__", None)],
        [(1, "Ships"), (1, "Hidden"), (2, "Tiffs"), (2, "Media_categories_x"), (3, "Other")])
    pairs = curate.pair_variants(pages)
    assert [(r.jpeg_id, r.tiff_id) for r in pairs.collect()] == [(1, 2)]
    hidden = curate.hidden_categories(pages, texts)
    adds = curate.sync_categories(pairs, links, hidden)
    assert {(r.page_id, tuple(r.added)) for r in adds.collect()} == {(1, ("Tiffs",)), (2, ("Ships",))}
    grown = links.unionByName(adds.select(F.col("page_id").alias("cl_from"), F.explode("added").alias("cl_to"),
                                          F.lit("file").alias("cl_type"), F.lit(T0).alias("cl_timestamp")))
    assert curate.sync_categories(pairs, grown, hidden).count() == 0

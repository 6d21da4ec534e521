import datetime as dt

import pytest

from comparing import assert_same, table_df
from curatorium.operators import reports, scope
from curatorium.plans import dashboard, dashboard_sql

CASES = [
    ("expand_project_scope", dashboard_sql.EXPAND_PROJECT_SCOPE_SQL),
    ("scope_members", dashboard_sql.SCOPE_MEMBERS_SQL),
    ("popular_categories", dashboard_sql.POPULAR_CATEGORIES_SQL),
    ("contributor_counts", dashboard_sql.CONTRIBUTOR_COUNTS_SQL),
    ("contributor_tiers", dashboard_sql.CONTRIBUTOR_TIERS_SQL),
    ("usage_ranking", dashboard_sql.USAGE_RANKING_SQL),
    ("single_use_files", dashboard_sql.SINGLE_USE_FILES_SQL),
    ("least_categorized", dashboard_sql.LEAST_CATEGORIZED_SQL),
    ("most_edited", dashboard_sql.MOST_EDITED_SQL),
    ("largest_images", dashboard_sql.LARGEST_IMAGES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, base, duck, name, sql):
    assert_same(getattr(dashboard, name)(spark, base), duck, sql)


def test_sample_is_subset_and_stable(spark, base):
    full = {tuple(r) for r in dashboard.single_use_files(spark, base).collect()}
    a = dashboard.single_use_sample(spark, base, seed=7)
    b = dashboard.single_use_sample(spark, base, seed=7).repartition(3)
    rows_a, rows_b = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    assert rows_a == rows_b and set(rows_a) <= full
    per_project = {}
    for p, *_ in full:
        per_project[p] = per_project.get(p, 0) + 1
    got = {}
    for p, *_ in rows_a:
        got[p] = got.get(p, 0) + 1
    assert got == {p: min(10, n) for p, n in per_project.items()}


def test_approx_contributors_within_error(spark, base):
    exact = {r["project"]: 0 for r in []}
    for r in dashboard.contributor_counts(spark, base).groupBy("project").count().collect():
        exact[r["project"]] = r["count"]
    approx = {r["project"]: r["approx_users"] for r in dashboard.approx_distinct_contributors(spark, base).collect()}
    assert set(approx) == set(exact)
    for p, n in exact.items():
        assert abs(approx[p] - n) <= max(0.05 * n, 2)


T0 = dt.datetime(2020, 1, 1)


def _pages(spark, rows):
    return table_df(spark, "wiki_page", [(i, ns, t, False, 1, T0) for i, ns, t in rows])


def _links(spark, rows):
    return table_df(spark, "categorylinks", [(f, to, "page", T0) for f, to in rows])


def test_scope_depth_cycle_and_diamond(spark):
    # Tree: Root -> A -> B -> C -> D, A -> C (diamond), D -> A (cycle).
    pages = _pages(spark, [(1, 14, "A"), (2, 14, "B"), (3, 14, "C"), (4, 14, "D"), (10, 6, "f.jpg")])
    links = _links(spark, [(1, "Root"), (2, "A"), (3, "B"), (3, "A"), (4, "C"), (1, "D"), (10, "D")])
    projects = table_df(spark, "projects", [("p0", "Root", "r", None), ("p2", "Root", "r", "Recursive "),
                                            ("p9", "Root", "r", " recursive 9"), ("px", "Nowhere", "r", "recursive")])
    got = {(r.project, r.category): r.depth for r in scope.expand_project_scope(projects, pages, links).collect()}
    assert got == {("p0", "Root"): 0, ("p2", "Root"): 0, ("p2", "A"): 1, ("p2", "C"): 2, ("p2", "B"): 2,
                   ("p9", "Root"): 0, ("p9", "A"): 1, ("p9", "B"): 2, ("p9", "C"): 2, ("p9", "D"): 3,
                   ("px", "Nowhere"): 0}


def test_tiers_thresholds_and_bots(spark):
    pages = _pages(spark, [(1, 6, "f.jpg")])
    links = _links(spark, [(1, "Root")])
    projects = table_df(spark, "projects", [("p", "Root", "r", None)])
    revs = []
    rid = 0
    for user, n in [("u9", 9), ("u10", 10), ("u99", 99), ("u100", 100), ("TidyBot", 5), ("Abbott", 3), (None, 2)]:
        for _ in range(n):
            rid += 1
            revs.append((rid, 1, T0, user, "", False))
    revs.append(revs[0])  # an exact repeat counts once
    revision = table_df(spark, "revision", revs)
    members = scope.scope_members(scope.expand_project_scope(projects, pages, links), pages, links)
    counts = reports.contributor_counts(members, revision)
    assert {(r.user, r.edits) for r in counts.collect()} == {("u9", 9), ("u10", 10), ("u99", 99), ("u100", 100)}
    tiers = {r.tier: (r.users, r.names, r.shown) for r in reports.contributor_tiers(counts, projects).collect()}
    assert tiers == {"1000+": (0, [], False), "100+": (1, ["u100"], True), "10+": (2, ["u99", "u10"], True),
                     "under 10": (1, ["u9"], True)}

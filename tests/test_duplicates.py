import datetime as dt
import itertools
import random

import pytest

from comparing import assert_same, table_df
from curatorium.operators import dedup
from curatorium.plans import duplicates, duplicates_sql

CASES = [
    ("duplicate_groups", duplicates_sql.DUPLICATE_GROUPS_SQL),
    ("sha1_duplicate_groups", duplicates_sql.SHA1_DUPLICATE_GROUPS_SQL),
    ("near_duplicate_pairs", duplicates_sql.NEAR_DUPLICATE_PAIRS_SQL),
    ("near_duplicate_sets", duplicates_sql.NEAR_DUPLICATE_SETS_SQL),
    ("search_files", duplicates_sql.SEARCH_FILES_SQL),
    ("candidate_blocks", duplicates_sql.CANDIDATE_BLOCKS_SQL),
    ("dual_hash_groups", duplicates_sql.DUAL_HASH_GROUPS_SQL),
    ("exclude_linked", duplicates_sql.EXCLUDE_LINKED_SQL),
    ("duplicate_tag_plan", duplicates_sql.DUPLICATE_TAG_PLAN_SQL),
    ("blocked_duplicate_tag_plan", duplicates_sql.BLOCKED_DUPLICATE_TAG_PLAN_SQL),
]


# Blocks at this size hold no repeated hash, so these two may be empty.
MAY_BE_EMPTY = {"dual_hash_groups", "blocked_duplicate_tag_plan"}


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, base, duck, name, sql):
    assert_same(getattr(duplicates, name)(spark, base), duck, sql, expect_rows=name not in MAY_BE_EMPTY)


def test_dual_hash_labels(spark):
    t0 = dt.datetime(2020, 1, 1)
    # Block 090714-N: a and b share a pHash; c and d share only a dHash; e shares nothing.
    rows = [("090714-N-1-a.jpg", 1, 10), ("x_090714-N_b.jpg", 1, 11), ("090714-N-c.JPG", 2, 20),
            ("090714-N-d.jpeg", 3, 20), ("090714-N-e.jpg", 4, 30), ("120101-A-seed.jpg", 5, 40)]
    pages = table_df(spark, "wiki_page", [(i, 6, n, False, 1, t0) for i, (n, _, _) in enumerate(rows)])
    texts = table_df(spark, "page_text", [(i, "{{PD-Gov-Generic}}", None) for i in range(len(rows))])
    image = table_df(spark, "image", [(n, 1, 1, 1, "a", "image/jpeg", p, d, t0) for n, p, d in rows])
    got = {(r.block_key, r.page_title, r.kind, r.hash_hex) for r in dedup.dual_hash_groups(pages, texts, image).collect()}
    assert got == {("090714-N", "090714-N-1-a.jpg", "phash", "0000000000000001"),
                   ("090714-N", "x_090714-N_b.jpg", "phash", "0000000000000001"),
                   ("090714-N", "090714-N-c.JPG", "dhash", "0000000000000014"),
                   ("090714-N", "090714-N-d.jpeg", "dhash", "0000000000000014")}
    blocks = {(r.block_key, r.n_files, r.status) for r in dedup.candidate_blocks(pages, texts).collect()}
    assert blocks == {("090714-N", 5, "ok"), ("120101-A", 1, "too_small")}


def _unsigned(h):
    return h & ((1 << 64) - 1)


def _brute(hashes, tol):
    out = set()
    for a, b in itertools.combinations(sorted(set(hashes), key=_unsigned), 2):
        d = bin(_unsigned(a) ^ _unsigned(b)).count("1")
        if 1 <= d <= tol:
            out.add((a, b, d))
    return out


def _signed(u):
    return u - (1 << 64) if u >= 1 << 63 else u


def _flip(h, n, rng):
    u = _unsigned(h)
    for b in rng.sample(range(64), n):
        u ^= 1 << b
    return _signed(u)


def test_exact_pairs_equal_brute_force(spark):
    rng = random.Random(3)
    base = [_signed(rng.getrandbits(64)) for _ in range(60)] + [0, 0xF, 0xFF, -1, _signed(1 << 63)]
    hashes = list(base)
    for h in base[:30]:
        for n in (1, 2, 6, 7):
            hashes.append(_flip(h, n, rng))
    df = spark.createDataFrame([(h,) for h in hashes], "hash long")
    for blocks in (None, 7, 10):
        got = {tuple(r) for r in dedup.near_duplicate_pairs(df, 6, blocks).collect()}
        assert got == _brute(hashes, 6)


def test_sets_are_not_transitive(spark):
    # 0x0, 0xF and 0xFF at tolerance 6: 0xF lists under 0x0, 0xFF under 0xF.
    image = table_df(spark, "image", [(f"f{h}.jpg", 1, 1, 1, "a", "image/jpeg", h, None, dt.datetime(2020, 1, 1))
                                      for h in (0, 0xF, 0xFF)])
    pairs = dedup.near_duplicate_pairs(dedup.distinct_hashes(image), 6)
    got = {(r.hash, r.seed, r.distance) for r in dedup.near_duplicate_sets(pairs, image).collect()}
    assert got == {(0xF, 0, 4), (0xFF, 0xF, 4)}


def test_approx_pairs_recall_and_precision(spark, base):
    image = duplicates.Catalog(spark, base).image
    hashes = [r.hash for r in dedup.distinct_hashes(image).collect()]
    truth = _brute(hashes, 12)
    got = [tuple(r) for r in duplicates.approx_near_duplicate_pairs(spark, base).collect()]
    assert len(got) == len(set(got))
    assert set(got) <= truth
    near = {p for p in truth if p[2] <= 6}
    assert len(set(got) & truth) >= 0.9 * len(truth)
    assert len(set(got) & near) >= 0.9 * len(near)


def test_exclude_linked_cases(spark):
    t0 = dt.datetime(2020, 1, 1)
    names = ["A_b.jpg", "C d.jpg", "E.jpg", "F.png", "G.jpg"]
    image = table_df(spark, "image", [(n, 1, 1, 1, "a", "image/jpeg", 5, None, t0) for n in names])
    pages = table_df(spark, "wiki_page", [(i, 6, n.replace(" ", "_"), False, 1, t0) for i, n in enumerate(names)])
    texts = table_df(spark, "page_text", [
        (0, "see [[File:C_d.jpg]]", None),       # names another member, underscores for spaces
        (1, "plain", None),
        (2, "<gallery>\nx\n</gallery>", None),   # holds a gallery
        (3, "mentions F.png only, itself", None),
        (4, None, None),
    ])
    groups = dedup.duplicate_groups(image)
    kept = {r.page_title for r in dedup.exclude_linked(groups, pages, texts).collect()}
    assert kept == {"C d.jpg", "F.png", "G.jpg"}


def test_pairs_sharing_many_keys_come_once_from_one_shuffle(spark):
    rng = random.Random(11)
    hashes = [_signed(rng.getrandbits(6)) for _ in range(90)]  # all share their upper bits, so nearly every key
    df = spark.createDataFrame([(h,) for h in hashes], "hash long").repartition(3)
    pairs = dedup.approx_near_duplicate_pairs(df)
    got = [tuple(r) for r in pairs.collect()]
    assert len(got) == len(set(got)) and set(got) == _brute(hashes, 12)
    plan = pairs._jdf.queryExecution().toString()
    assert "Join" not in plan and "Broadcast" not in plan  # keys are many times the hashes: no task or driver may hold them all


def test_keys_per_hash_stay_few_for_millions_of_hashes():
    blocks = dedup.choose_blocks(10_000_000, 6, dedup.CROWD)
    assert len(dedup.pigeonhole_masks(6, blocks)) <= 28


def test_sets_shuffle_the_keys_once(spark, base):
    plan = duplicates.near_duplicate_sets(spark, base)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("posexplode") == 1

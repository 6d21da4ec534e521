import datetime as dt

from comparing import assert_same
from curatorium.plans import incremental, incremental_sql
from curatorium.sources.catalog import SCHEMAS
from curatorium.streaming import incremental as streams

T0 = dt.datetime(2020, 1, 1)


def test_revision_load_matches_reference(spark, base, duck):
    assert_same(incremental.revision_incremental_load(spark, base), duck, incremental_sql.REVISION_INCREMENTAL_LOAD_SQL)


def test_photo_screen_matches_reference(spark, base, duck):
    assert_same(incremental.photo_incremental_screen(spark, base), duck, incremental_sql.PHOTO_INCREMENTAL_SCREEN_SQL)


def test_contributor_stream_matches_reference(spark, base, duck):
    assert_same(incremental.contributor_counts_stream(spark, base), duck, incremental_sql.CONTRIBUTOR_COUNTS_STREAM_SQL)


def _revs(spark, ids):
    return spark.createDataFrame([(i, i % 3, T0 - dt.timedelta(days=i), "u", None, False) for i in ids],
                                 SCHEMAS["revision"])


def test_restart_and_late_repeats_add_nothing(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _revs(spark, [1, 2, 3]).coalesce(1).write.parquet(f"{src}/revision.parquet")  # one file per arrival
    table = streams.load_revisions(spark, src, out, ckpt)
    assert sorted(r.rev_id for r in table.read().collect()) == [1, 2, 3]
    streams.load_revisions(spark, src, out, ckpt)  # restart with nothing new
    assert table.read().count() == 3
    _revs(spark, [3, 0, 2, 9]).coalesce(1).write.mode("append").parquet(f"{src}/revision.parquet")  # repeats, late rows
    streams.load_revisions(spark, src, out, ckpt)
    rows = table.read().collect()
    assert sorted(r.rev_id for r in rows) == [0, 1, 2, 3, 9]
    assert len({r.batch_id for r in rows}) == 2


def test_replayed_batch_replaces_its_partition(spark, tmp_path):
    table = streams.BatchTable(spark, str(tmp_path / "t"), SCHEMAS["revision"])
    table.write(_revs(spark, [1, 2]), 0)
    table.write(_revs(spark, [3]), 1)
    table.write(_revs(spark, [3, 4]), 1)  # the same batch written again after a failure
    assert sorted((r.batch_id, r.rev_id) for r in table.read().collect()) == [(0, 1), (0, 2), (1, 3), (1, 4)]
    assert sorted(r.rev_id for r in table.before(1).collect()) == [1, 2]


def test_small_files_share_a_batch(spark, tmp_path):
    for i in range(4):  # four arrivals that repeat each other's last row
        _revs(spark, [i, i + 1]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/src/revision.parquet")
    rows = streams.load_revisions(spark, f"{tmp_path}/src", f"{tmp_path}/out", f"{tmp_path}/ckpt").read().collect()
    assert sorted(r.rev_id for r in rows) == [0, 1, 2, 3, 4]
    assert {r.batch_id for r in rows} == {0}


def _land_apart(df, path):
    """Each row in a file of its own, as small arrivals leave them."""
    df.repartition(4, df.columns[0]).write.parquet(path)
    df.coalesce(1).write.mode("append").parquet(path)  # and all of them again


def test_counts_of_small_files_come_from_one_batch(spark, tmp_path):
    _land_apart(_revs(spark, range(6)), f"{tmp_path}/revision.parquet")
    scope = spark.createDataFrame([("p", 0), ("p", 1)], "project string, page_id long")
    table = streams.contributor_counts(spark, str(tmp_path), scope, f"{tmp_path}/out", f"{tmp_path}/ckpt")
    assert [tuple(r) for r in table.read().collect()] == [("p", "u", 4, 0)]


def test_small_photo_files_share_a_batch(spark, base, tmp_path):
    _land_apart(spark.read.parquet(f"{base}/photo.parquet").limit(20), f"{tmp_path}/photo.parquet")
    accepted, rejected = streams.screen_photos(spark, str(tmp_path), f"{tmp_path}/out", f"{tmp_path}/ckpt")
    rows = accepted.read().union(rejected.read()).collect()
    assert rows and len({r.id for r in rows}) == len(rows) and {r.batch_id for r in rows} == {0}


def test_small_log_files_share_a_batch(spark, base, tmp_path):
    _land_apart(spark.read.parquet(f"{base}/upload_attempt.parquet").limit(20), f"{tmp_path}/upload_attempt.parquet")
    rows = streams.fold_attempts(spark, str(tmp_path), f"{tmp_path}/out", f"{tmp_path}/ckpt").read().collect()
    assert rows and {r.batch_id for r in rows} == {0}


def test_small_feed_files_share_a_batch(spark, base, tmp_path):
    pages = spark.read.parquet(f"{base}/payload.parquet").where("source = 'feed'")
    _land_apart(pages, f"{tmp_path}/payload.parquet")
    titles = spark.read.parquet(f"{base}/wiki_page.parquet")
    table = streams.ingest_feed(spark, str(tmp_path), titles, f"{tmp_path}/out", f"{tmp_path}/ckpt")
    rows = table.read().collect()
    assert rows and {r.batch_id for r in rows} == {0} and len({r.filename for r in rows}) == len(rows)

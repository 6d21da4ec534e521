import datetime as dt
import itertools
import random

from comparing import assert_same, spark_rows, table_df
from curatorium.operators import dedup, ingest, uploads
from curatorium.plans import incremental, recordings, uploads_sql
from curatorium.plans import uploads as plans
from curatorium.streaming import BatchTable
from curatorium.streaming import incremental as streams
from pyspark.sql import functions as F

T0 = dt.datetime(2024, 1, 1)


def test_retry_queue_matches_reference_as_table_and_stream(spark, base, duck):
    assert_same(plans.upload_retry_queue(spark, base), duck, uploads_sql.UPLOAD_RETRY_QUEUE_SQL)
    assert_same(incremental.upload_retry_stream(spark, base), duck, uploads_sql.UPLOAD_RETRY_QUEUE_SQL)


# A made-up upload log: (batch, file, attempt, code, message, minutes after T0).
LOG = [(1, "late.jpg", 1, None, "timeout", 0), (1, "late.jpg", 2, "429", "slow down", 5), (1, "late.jpg", 2, "429", "slow down", 5),
       (1, "done.jpg", 1, "ok", "", 0), (2, "done.jpg", 2, None, "timeout", 9),
       (1, "gone.jpg", 1, None, "was-deleted", 3), (1, "tie.jpg", 1, None, "exists", 1), (1, "tie.jpg", 1, None, "timeout", 1)]


def test_stream_folds_late_and_repeated_rows_over_restarts(spark, tmp_path):
    rows = [(*r[:5], T0 + dt.timedelta(minutes=r[5])) for r in LOG]
    want = [("late.jpg", "retry", 2, T0 + dt.timedelta(minutes=6)), ("tie.jpg", "force", 2, T0 + dt.timedelta(minutes=1))]
    assert spark_rows(uploads.retry_queue(uploads.file_states(table_df(spark, "upload_attempt", rows)))) == want
    src, out, checkpoint = (str(tmp_path / n) for n in ("src", "out", "checkpoint"))
    for part in (rows[4:], rows[1:4], rows[:2]):  # the newest rows arrive first, one row twice
        table_df(spark, "upload_attempt", part).coalesce(1).write.mode("append").parquet(f"{src}/upload_attempt.parquet")
        table = streams.fold_attempts(spark, src, out, checkpoint)
    assert spark_rows(uploads.retry_queue(streams.latest_states(table))) == want


def test_album_names(spark):
    rows = [("IMG_0001.jpg", "Trip", "0001 Trip 1.jpg"), ("DSC01.JPG", " _Trip: [A]_", "Trip (A) 1.jpg"), (None, None, " 1.jpg"),
            ("a.JPG.jpg #3　x_", "「B」", "a -3 x (B) 1.jpg"), ("A _B", "c\td", "A B c d 1.jpg")]
    got = spark.createDataFrame(rows, "title string, album string, want string").select(
        recordings.album_filename(F.col("title"), F.col("album"), F.lit(1)).alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_landed_files_known_to_the_catalog_or_the_batch(spark):
    items = spark.createDataFrame([("a", 1, "t1"), ("a", 2, "t2"), ("b", 1, "t3"), ("b", 2, "t4"), ("b", 3, None), ("c", 1, "t5")],
                                  "url string, position int, thumb string")
    media = table_df(spark, "album_media", [("t1", "AA", 1, T0), ("t2", "bb", 1, T0), ("t3", "aa", 1, T0), ("t4", None, 1, T0)])
    image = table_df(spark, "image", [(n, 1, 1, 1, "BB", "image/jpeg", None, None, T0) for n in ("Z.jpg", "Y.jpg")])
    assert spark_rows(ingest.known_landed_files(items, media, image)) == [
        ("a", 1, "new", None), ("a", 2, "duplicate", "Y.jpg"), ("b", 1, "duplicate", "batch:t1"), ("b", 2, "unchecked", None),
        ("b", 3, "unchecked", None), ("c", 1, "unchecked", None)]


def test_each_name_goes_to_one_upload(spark):
    rows = [("photo", "2", "h2", "A b.jpg", "accepted"), ("photo", "1", "h2", "A b.jpg", "accepted"), ("photo", "3", None, "A b.jpg", "accepted"),
            ("album", "4", "h1", "A b.jpg", "accepted"), ("album", "5", "h1", "Old one.jpg", "accepted"), ("chart", "6", "h1", "Old one.jpg", "accepted"),
            ("album", "7", "h1", None, "accepted"), ("photo", "8", "h0", "A b.jpg", "licence")]
    found = spark.createDataFrame(rows, "source string, item string, href string, filename string, outcome string")
    titles = spark.createDataFrame([("Old_one.jpg",), ("Old_one.jpg",)], "page_title string")
    got = {r.item: r.outcome for r in uploads.one_per_name(found, titles, ("photo", "album", "chart"), ("chart",)).collect()}
    assert got == {"1": "accepted", "2": "name_repeated", "3": "name_repeated", "4": "name_repeated", "5": "name_exists", "6": "accepted",
                   "7": "incomplete", "8": "licence"}


def test_batch_manifest_accounts_for_every_candidate(spark, small_base, tmp_path):
    out = str(tmp_path / "batches")
    manifest, rejects = plans.write_batch(spark, small_base, out, batch_id=7)
    rows = manifest.read().collect()
    assert {r.source for r in rows} >= {"photo", "recording", "album", "chart"}
    assert len({r.filename for r in rows}) == len(rows) and all(r.batch_id == 7 and r.filename for r in rows)
    assert len(rows) + rejects.read().count() == plans.candidates(spark, small_base).count()
    assert rejects.read().where("outcome = 'accepted' OR outcome IS NULL").isEmpty()


def test_a_batch_written_again_without_rows_is_empty(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "t"), streams.SCREEN_SCHEMA)
    rows = spark.createDataFrame([("1", None)], streams.SCREEN_SCHEMA)
    for batch_id in (0, 1):
        table.write(rows, batch_id)
    table.write(rows.limit(0), 1)
    assert [r.batch_id for r in table.read().collect()] == [0]


def test_pairs_are_exact_for_every_number_of_blocks(spark):
    rng = random.Random(5)
    seeds = [rng.getrandbits(64) for _ in range(40)]
    values = {s ^ sum(1 << b for b in rng.sample(range(64), k)) for s in seeds for k in (0, 3, 6, 7)}
    want = {(a, b) for a, b in itertools.combinations(sorted(values), 2) if (a ^ b).bit_count() <= 6}
    hashes = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "hash long")
    for blocks in (None, 7, 8, 9, 10):
        pairs = dedup.near_duplicate_pairs(hashes, blocks=blocks).collect()
        assert {(p.hash_a % (1 << 64), p.hash_b % (1 << 64)) for p in pairs} == want and len(pairs) == len(want)


def test_keys_grow_with_the_number_of_hashes():
    chosen = [dedup.choose_blocks(10 ** n, 6) for n in range(1, 11)]
    assert chosen == sorted(chosen) and chosen[0] == 7
    for n, blocks in zip(range(1, 11), chosen, strict=True):
        assert 10 ** n / 2 ** (64 * (blocks - 6) // blocks) < 5

"""Incremental loads: revision dumps, contributor counts and photo screening as streams.

De-duplication uses Spark's streaming ``dropDuplicates`` without a watermark: its state holds
every key seen, so a repeat arriving in any later batch is dropped while late rows are still
taken (nothing expires for lateness). With the RocksDB state store provider that state lives
on local disk of the executors and is snapshotted to the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import underscored
from ..operators import feed as feed_ops
from ..operators import ingest, reports, uploads
from ..sources import feed as feed_src
from ..sources.catalog import NS_FILE, SCHEMAS
from . import BatchTable, run_available, stream_table

SCREEN_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("reject_reason", T.StringType())])
COUNTS_SCHEMA = T.StructType([T.StructField("project", T.StringType()), T.StructField("user", T.StringType()),
                              T.StructField("edits", T.LongType())])


def load_revisions(spark: SparkSession, base: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None) -> BatchTable:
    """Append each new distinct revision (by ``rev_id``) to the table at ``out``."""
    table = BatchTable(spark, out, SCHEMAS["revision"])
    stream = stream_table(spark, base, "revision", max_files_per_trigger).dropDuplicates(["rev_id"])
    run_available(stream, lambda df, batch_id: table.write(df, batch_id), checkpoint)
    return table


def screen_photos(spark: SparkSession, base: str, out: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> tuple[BatchTable, BatchTable]:
    """Screen each photo once as it arrives; accepted and rejected IDs go to separate tables."""
    accepted = BatchTable(spark, f"{out.rstrip('/')}/accepted", SCREEN_SCHEMA)
    rejected = BatchTable(spark, f"{out.rstrip('/')}/rejected", SCREEN_SCHEMA)
    photos = stream_table(spark, base, "photo", max_files_per_trigger).dropDuplicates(["id"])
    gated = ingest.gate_licences(photos)
    screened = gated.select("id", ingest.first_failure(
        ingest.photo_screen_rules(F.col("reject_reason").isNull())).alias("reject_reason"))

    def handle(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        accepted.write(df.where(F.col("reject_reason").isNull()), batch_id)
        rejected.write(df.where(F.col("reject_reason").isNotNull()), batch_id)
        df.unpersist()

    run_available(screened, handle, checkpoint)
    return accepted, rejected


def contributor_counts(spark: SparkSession, base: str, files_in_scope: DataFrame, out: str, checkpoint: str,
                       bot_pattern: str = reports.BOT_PATTERN, max_files_per_trigger: int | None = None) -> BatchTable:
    """Keep ``(project, user, edits)`` current at ``out`` as revisions stream in.

    ``files_in_scope`` is the static ``(project, page_id)`` table. Each revision is counted
    once (stateful de-duplication on ``rev_id``), then joined to the static scope and counted
    by a streaming aggregation whose running totals are checkpointed. Every trigger writes the
    complete current counts, bounded by projects times users, as its own batch partition;
    ``current_counts`` reads the latest one.
    """
    table = BatchTable(spark, out, COUNTS_SCHEMA)
    revs = stream_table(spark, base, "revision", max_files_per_trigger)
    revs = revs.where(reports.human_edits(revs, bot_pattern)).select("rev_id", "rev_page", "rev_user_text")
    scope = files_in_scope.select("project", F.col("page_id").alias("rev_page"))
    counts = (revs.dropDuplicates(["rev_id"]).join(scope, "rev_page")
              .groupBy("project", F.col("rev_user_text").alias("user")).agg(F.count(F.lit(1)).alias("edits")))
    run_available(counts, lambda df, batch_id: table.write(df, batch_id), checkpoint, output_mode="complete")
    return table


def current_counts(table: BatchTable) -> DataFrame:
    """The counts written by the latest trigger."""
    all_rows = table.read()
    latest = all_rows.agg(F.max("batch_id").alias("batch_id"))
    return all_rows.join(latest, "batch_id", "left_semi").drop("batch_id")


FILE_STATE_SCHEMA = T.StructType([T.StructField("filename", T.StringType()), T.StructField("finished", T.BooleanType()),
                                  T.StructField("n_attempts", T.LongType()), T.StructField("action", T.StringType()),
                                  T.StructField("attempted_at", T.TimestampType()), T.StructField("wait_s", T.IntegerType())])


def fold_attempts(spark: SparkSession, base: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None) -> BatchTable:
    """Keep each file's upload state current at ``out`` as log rows stream in.

    Each trigger writes the state of the files it touched; ``latest_states`` reads the newest one per file.
    """
    table = BatchTable(spark, out, FILE_STATE_SCHEMA)
    states = uploads.file_states(stream_table(spark, base, "upload_attempt", max_files_per_trigger))
    run_available(states, lambda df, batch_id: table.write(df, batch_id), checkpoint, output_mode="update")
    return table


def latest_states(table: BatchTable) -> DataFrame:
    state = F.struct(*[f.name for f in FILE_STATE_SCHEMA.fields[1:]])
    return table.read().groupBy("filename").agg(F.max_by(state, "batch_id").alias("s")).select("filename", "s.*")


FEED_MANIFEST_SCHEMA = T.StructType([T.StructField("filename", T.StringType()), T.StructField("href", T.StringType()),
                                     T.StructField("self_link", T.StringType()),
                                     T.StructField("fetched_at", T.TimestampType())])


def ingest_feed(spark: SparkSession, base: str, wiki_page: DataFrame, out: str, checkpoint: str,
                max_files_per_trigger: int | None = None) -> BatchTable:
    """Streamed feed ingest: each micro-batch adds the renditions whose file name no catalog file has.

    A name seen again is added again only if that fetch is earlier than all before, as files may
    arrive out of order; ``first_sightings`` reads one row per name. The catalog is a static table,
    earlier batches are read back from the output, and each batch overwrites only its own partition,
    so a replay or restart adds nothing twice.
    """
    table = BatchTable(spark, out, FEED_MANIFEST_SCHEMA)
    files = wiki_page.where(F.col("page_namespace") == NS_FILE).select(F.col("page_title").alias("_t"))
    stream = stream_table(spark, base, "payload", max_files_per_trigger).where(F.col("source") == "feed")

    def handle(df: DataFrame, batch_id: int) -> None:
        # Every fetch counts as a page of its own, also of the same address.
        fetches = df.distinct().withColumn("url", F.concat_ws(" ", "url", F.col("fetched_at").cast("string"), F.xxhash64("body").cast("string")))
        entries = feed_src.feed_entries(feed_src.good_pages(feed_src.parse_pages(fetches))).persist()  # read three times
        seen = _earliest(feed_ops.named_renditions(entries).join(entries.select("url", "position", "fetched_at"), ["url", "position"]))
        known = table.before(batch_id).groupBy("filename").agg(F.min("fetched_at").alias("_known"))
        fresh = (seen.withColumn("_t", underscored("filename")).join(files, "_t", "left_anti").join(known, "filename", "left")
                 .where("_known IS NULL OR fetched_at < _known").drop("_t", "_known"))
        table.write(fresh, batch_id)
        entries.unpersist()

    run_available(stream, handle, checkpoint)
    return table


def _earliest(sightings: DataFrame) -> DataFrame:
    first = sightings.groupBy("filename").agg(F.min(F.struct("fetched_at", "href", "self_link")).alias("s"))
    return first.select("filename", "s.href", "s.self_link", "s.fetched_at")


def first_sightings(table: BatchTable) -> DataFrame:
    """``(filename, href, self_link)`` of each name's earliest fetch."""
    return _earliest(table.read()).drop("fetched_at")

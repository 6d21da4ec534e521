"""What is left to upload: the retry queue folded from upload logs, and one manifest from many sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import underscored
from . import ingest

# Actions of the failure triage in ascending order; the smaller one decides between equal log rows.
ACTIONS = ("done", "force", "redownload", "retry", "skip", "wrong_format")


def file_states(attempts: DataFrame) -> DataFrame:
    """``(filename, finished, n_attempts, action, attempted_at, wait_s)``: what an upload log says of each file.

    A file is finished once any of its rows succeeded; the latest row gives the action. Repeated rows
    count once. The fold is a plain aggregation, so tables and streams share it, and neither the order
    of arrival nor a file with very many rows matters.
    """
    rows = ingest.triage_failures(attempts.dropDuplicates())
    smaller_first = -F.array_position(F.array(*[F.lit(a) for a in ACTIONS]), F.col("action"))
    last = F.struct("attempted_at", "attempt", "batch_id", smaller_first.alias("order"), "wait_s", "action")
    return (rows.groupBy("filename")
            .agg(F.bool_or(F.col("action") == "done").alias("finished"), F.count(F.lit(1)).alias("n_attempts"), F.max(last).alias("last"))
            .select("filename", "finished", "n_attempts", "last.action", "last.attempted_at", "last.wait_s"))


def retry_queue(states: DataFrame) -> DataFrame:
    """``(filename, action, n_attempts, not_before)`` of the files that are neither finished nor given up."""
    not_before = F.col("attempted_at") + F.make_dt_interval(secs=F.col("wait_s"))
    return (states.where(~F.col("finished") & (F.col("action") != "skip"))
            .select("filename", "action", "n_attempts", not_before.alias("not_before")))


def one_per_name(uploads: DataFrame, file_titles: DataFrame, priority: Sequence[str], replacing: Sequence[str] = ()) -> DataFrame:
    """Settles which upload gets each file name: ``outcome`` becomes 'accepted' for one upload per name.

    ``uploads`` holds ``source, item, href, filename, outcome``; rows with another outcome than 'accepted'
    keep it. Uploads without a name are 'incomplete', those whose name a file page has 'name_exists',
    unless their source is ``replacing`` older versions. Of several uploads for one name the first source
    in ``priority`` wins, then the smallest href and item; the others are 'name_repeated'.
    """
    accepted = F.col("outcome") == "accepted"
    checked = uploads.withColumn("_title", F.when(accepted & ~F.col("source").isin(*replacing), underscored("filename")))
    titles = file_titles.select(F.col("page_title").alias("_title"))
    existing = (titles.join(checked.select("_title").distinct(), "_title", "left_semi").distinct().withColumn("_exists", F.lit(True)))
    named = (checked.join(existing, "_title", "left")
             .withColumn("outcome", F.when(~accepted, F.col("outcome")).when(F.col("filename").isNull(), "incomplete")
                         .when(F.col("_exists"), "name_exists").otherwise("accepted"))
             .withColumn("_order", F.struct(F.array_position(F.array(*[F.lit(s) for s in priority]), F.col("source")).alias("source"),
                                            F.col("href").isNull().alias("no_href"), "href", "item")))
    firsts = named.where(accepted).groupBy("filename").agg(F.min("_order").alias("_first"))
    beaten = accepted & ~F.col("_order").eqNullSafe(F.col("_first"))
    return (named.join(firsts, "filename", "left").withColumn("outcome", F.when(beaten, "name_repeated").otherwise(F.col("outcome")))
            .drop("_title", "_exists", "_order", "_first"))

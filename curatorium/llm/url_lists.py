"""URL captures checked against the list entries that were active when each was fetched.

Dated additions and removals of a host become validity intervals. An as-of join then finds, for
every capture, the lists that held its host or a parent domain at that time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SALTS = 16


def host_of(url: Column) -> Column:
    """Lower-case host of a URL; null without one."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1))
    return F.when(host != "", F.rtrim(host, F.lit(".")))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``(list, host, since, until)`` from ``entries (list, host, action, at)``; ``until`` is exclusive, null while open.

    ``action`` is ``add`` or ``remove``. Repeated additions extend nothing, removals without an
    addition are ignored, and of entries at the same time the removal counts. Entries with a null
    field or another action are ignored.
    """
    clean = (entries.where(F.col("action").isin("add", "remove")).dropna(subset=["list", "host", "at"])
             .groupBy("list", F.lower("host").alias("host"), "at").agg(F.max("action").alias("action")))
    history = Window.partitionBy("list", "host").orderBy("at")
    changes = clean.withColumn("_before", F.lag("action", 1, "remove").over(history)).where("action <> _before")
    return (changes.select("list", "host", "action", F.col("at").alias("since"), F.lead("at").over(history).alias("until"))
            .where("action = 'add'").drop("action"))


def filter_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """``captures`` with ``host``, ``listed_in`` (sorted list names, empty if none) and ``allowed``.

    Every row stays. A capture without a host or a time is on no list. Captures of one host and
    time are looked up once, and lookups of a busy host are spread over ``SALTS`` parts. Columns of
    the three names are replaced.
    """
    salt = F.pmod(F.xxhash64("_at"), F.lit(SALTS)).cast("int")
    marked = captures.withColumns({"host": host_of(F.col(url)), "_at": F.col(fetched_at)})
    visits = marked.select("host", "_at").dropna().distinct().withColumn("_salt", salt)
    labels = F.split("host", r"\.")
    domains = visits.select("*", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))).alias("_domain"))
    lists = (validity_intervals(entries).withColumnRenamed("host", "_domain")
             .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    active = (domains.join(lists, ["_domain", "_salt"]).where("_at >= since AND (until IS NULL OR _at < until)")
              .groupBy("host", "_at").agg(F.array_sort(F.collect_set("list")).alias("_lists")))
    return (marked.drop("listed_in", "allowed").join(active, ["host", "_at"], "left")
            .withColumn("listed_in", F.coalesce("_lists", F.array().cast("array<string>")))
            .withColumn("allowed", F.size("listed_in") == 0).select(*[c for c in captures.columns if c not in ("host", "listed_in", "allowed")],
                                                                    "host", "listed_in", "allowed"))

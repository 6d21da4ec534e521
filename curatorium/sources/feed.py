"""Atom feed pages to entries, with malformed pages quarantined.

Each fetched page is parsed once by ``from_xml`` against a declared schema; entries are then
exploded with their position, so a page is never split across rows before parsing and no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.catalog import latest_payloads
from .payloads import single_root

LINK = "ARRAY<STRUCT<_rel: STRING, _title: STRING, _href: STRING>>"
FEED_SCHEMA = (
    "`leg:facets` STRUCT<`leg:facetYear`: STRUCT<_year: STRING, _total: STRING>>, "
    f"link {LINK}, "
    f"entry ARRAY<STRUCT<id: STRING, title: STRING, link: {LINK}, published: STRING, summary: STRING, "
    "`ukm:ISBN`: STRUCT<_Value: STRING>, `ukm:Year`: STRUCT<_Value: STRING>, category: ARRAY<STRUCT<_term: STRING>>>>, "
    "_corrupt_record STRING")
XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}


def strip(c) -> F.Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_pages(payload: DataFrame) -> DataFrame:
    """``(url, page, fetched_at, x)`` with the parsed page in ``x`` (corrupt ones included)."""
    return payload.select("url", "page", "fetched_at", F.from_xml("body", FEED_SCHEMA, XML_OPTIONS).alias("x"),
                          single_root("body").alias("whole"))


def latest_feed_pages(payload: DataFrame) -> DataFrame:
    """The latest fetch of each feed url (ties to the longest body), parsed."""
    return parse_pages(latest_payloads(payload.where(F.col("source") == "feed"), tie="longest"))


def quarantine(parsed: DataFrame) -> DataFrame:
    """``(url, page, fetched_at, reason)`` for pages that are not well-formed XML."""
    return (parsed.where(F.col("x._corrupt_record").isNotNull() | ~F.col("whole"))
            .select("url", "page", "fetched_at", F.lit("malformed_xml").alias("reason")))


def good_pages(parsed: DataFrame) -> DataFrame:
    """``(url, page, fetched_at, year, year_total, next_link, entries)`` for well-formed pages."""
    facet = F.col("x.`leg:facets`.`leg:facetYear`")
    next_link = F.get(F.filter(F.coalesce(F.col("x.link"), F.array()), lambda lk: lk["_rel"] == "next"), 0)["_href"]
    return (parsed.where(F.col("x._corrupt_record").isNull() & F.col("whole"))
            .select("url", "page", "fetched_at",
                    facet["_year"].try_cast("int").alias("year"), facet["_total"].try_cast("int").alias("year_total"),
                    next_link.alias("next_link"), F.coalesce(F.col("x.entry"), F.array()).alias("entries")))


def feed_entries(pages: DataFrame) -> DataFrame:
    """One row per entry: ``(url, page, position, title, self_link, published, summary, subjects,
    isbn, year, year_total, next_link, links, fetched_at)``."""
    e = F.col("e")
    title = strip(e["title"])
    summary = strip(e["summary"])
    self_link = F.get(F.filter(F.coalesce(e["link"], F.array()), lambda lk: lk["_rel"] == "self"), 0)["_href"]
    return (pages.select("url", "page", "fetched_at", "year", "year_total", "next_link",
                         F.posexplode("entries").alias("pos", "e"))
            .select("url", "page", (F.col("pos") + 1).cast("int").alias("position"), title.alias("title"),
                    self_link.alias("self_link"),
                    F.coalesce(e["published"], e.getField("ukm:Year")["_Value"]).alias("published"),
                    F.when(F.coalesce(summary, F.lit("")) == "", title).otherwise(summary).alias("summary"),
                    F.transform(F.coalesce(e["category"], F.array()), lambda c: c["_term"]).alias("subjects"),
                    e.getField("ukm:ISBN")["_Value"].alias("isbn"), "year", "year_total", "next_link",
                    F.coalesce(e["link"], F.array()).alias("links"), "fetched_at"))

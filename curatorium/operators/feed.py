"""Feed entries to upload candidates: classification, renditions, file names, the new-entry frontier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import underscored
from ..sources.catalog import NS_FILE

# Document types in a self link '.../id/TYPE/REST': type, category, key abbreviation.
URL_RULES = (
    ("hsi", "Harbour Statutory Instruments", "HSI"),
    ("hsr", "Harbour Statutory Rules", "HSR"),
    ("hpga", "Harbour Public General Acts", "HPGA"),
    ("hsdi", "Harbour Draft Instruments", "HSDI"),
    ("hmeasure", "Harbour Measures", "HM"),
    ("hwsi", "Harbour Welsh Instruments", "HWSI"),
    ("hnia", "Harbour Northern Acts", "HNIA"),
)
MAX_NAME_BYTES = 240
# Characters that may not appear in a file name; each becomes '-'.
UNSAFE = "/\\|:#[]{}"


def classify_by_url(entries: DataFrame, rules=URL_RULES) -> DataFrame:
    """Adds ``category``, ``key`` and ``reject_reason`` ('unknown_type') from the self link."""
    kind = F.regexp_extract("self_link", r"/id/([^/]*)/(.*)$", 1)
    rest = F.regexp_extract("self_link", r"/id/([^/]*)/(.*)$", 2)
    category, abbrev = None, None
    for t, cat, ab in rules:
        category = (F.when(kind == t, F.lit(cat)) if category is None else category.when(kind == t, F.lit(cat)))
        abbrev = (F.when(kind == t, F.lit(ab)) if abbrev is None else abbrev.when(kind == t, F.lit(ab)))
    key = F.concat(abbrev, F.lit(" "), F.translate(rest, "/", "-"))
    return (entries.withColumn("category", category).withColumn("key", key)
            .withColumn("reject_reason", F.when(F.col("category").isNull(), F.lit("unknown_type"))))


def renditions(entries: DataFrame) -> DataFrame:
    """``(url, position, ordinal, href, lang)``: PDF links, then print versions ending in pdf."""
    pdf = F.transform(F.filter("links", lambda lk: lk["_title"] == "PDF"), lambda lk: lk["_href"])
    prints = F.transform(F.filter("links", lambda lk: (lk["_title"] == "Print Version") & lk["_href"].endswith("pdf")),
                         lambda lk: lk["_href"])
    cands = F.concat(pdf, prints)
    lang = F.when(F.col("_n") == 1, F.lit(None).cast("string")).when(F.col("href").endswith("_we.pdf"), F.lit("we")) \
        .otherwise(F.lit("en"))
    return (entries.select("url", "position", cands.alias("_c"))
            .where((F.size("_c") > 0) & F.get(F.col("_c"), 0).endswith("pdf"))
            .select("url", "position", F.size("_c").alias("_n"), F.posexplode("_c").alias("pos", "href"))
            .select("url", "position", (F.col("pos") + 1).cast("int").alias("ordinal"), "href", lang.alias("lang")))


def feed_filename(title: Column, key: Column, lang: Column, max_bytes: int = MAX_NAME_BYTES) -> Column:
    """``short (key) lang.pdf``, or ``key lang.pdf`` when that exceeds ``max_bytes`` UTF-8 bytes."""
    short = F.translate(F.substring_index(title, " / ", 1), UNSAFE, "-" * len(UNSAFE))
    suffix = F.when(lang.isNotNull(), F.concat(F.lit(" "), lang)).otherwise(F.lit(""))
    full = F.concat(short, F.lit(" ("), key, F.lit(")"), suffix, F.lit(".pdf"))
    return F.when(F.octet_length(full) > max_bytes, F.concat(key, suffix, F.lit(".pdf"))).otherwise(full)


def named_renditions(entries: DataFrame) -> DataFrame:
    """``(url, position, ordinal, href, lang, filename, key, category)`` for classified entries."""
    classified = classify_by_url(entries).where(F.col("reject_reason").isNull())
    return (renditions(entries).join(classified.select("url", "position", "title", "key", "category", "self_link"),
                                     ["url", "position"])
            .withColumn("filename", feed_filename(F.col("title"), F.col("key"), F.col("lang"))))


def mark_new(named: DataFrame, wiki_page: DataFrame) -> DataFrame:
    """Adds ``is_new``: no file page carries the rendition's name."""
    files = wiki_page.where(F.col("page_namespace") == NS_FILE).select(F.col("page_title").alias("_t")).distinct() \
        .withColumn("_known", F.lit(True))
    return (named.withColumn("_t", underscored("filename")).join(files, "_t", "left")
            .withColumn("is_new", F.col("_known").isNull()).drop("_t", "_known"))


def feed_frontier(pages: DataFrame, entries: DataFrame, marked: DataFrame) -> DataFrame:
    """``(year, page, position, self_link)``: new entries on the pages before each year's first
    page with nothing new, a page without entries among them. The per-page flags are one aggregation; the frontier is a
    per-year minimum over pages, so no window spans a whole year's entries."""
    entry_new = marked.groupBy("url", "position").agg(F.max(F.col("is_new").cast("int")).alias("_new"))
    flagged = entries.join(entry_new, ["url", "position"], "left")
    per_page = (flagged.select("year", "page", "_new").union(pages.select("year", "page", F.lit(0))).groupBy("year", "page")
                .agg(F.max(F.coalesce(F.col("_new"), F.lit(0))).alias("_page_new")))
    frontier = per_page.where(F.col("_page_new") == 0).groupBy("year").agg(F.min("page").alias("_frontier"))
    return (flagged.where(F.col("_new") == 1).join(frontier, "year", "left")
            .where(F.col("_frontier").isNull() | (F.col("page") < F.col("_frontier")))
            .select("year", "page", "position", "self_link"))


def slice_ordered(entries: DataFrame, skip: int) -> DataFrame:
    """``(year, n, page, position, self_link)``: entries numbered per year by page and position,
    from number ``skip`` on, as a run resumed after ``skip - 1`` entries sees them."""
    w = Window.partitionBy("year").orderBy("page", "position")
    return (entries.withColumn("n", F.row_number().over(w).cast("long")).where(F.col("n") >= skip)
            .select("year", "n", "page", "position", "self_link"))


def feed_description(c_title: Column, c_summary: Column, c_published: Column, c_subjects: Column,
                     c_category: Column, c_isbn: Column, c_self: Column) -> Column:
    """Description page of a feed document; feed subjects equal to its category are left out."""
    subjects = F.filter(c_subjects, lambda s: s != c_category)
    return F.concat_ws(
        "\n", F.lit("{{Information"),
        F.concat(F.lit("|description="), c_summary),
        F.concat(F.lit("|date="), F.coalesce(c_published, F.lit(""))),
        F.concat(F.lit("|source="), c_self),
        F.lit("|author=Harbour authority"),
        F.when(c_isbn.isNotNull(), F.concat(F.lit("|other_fields={{Information field|name=ISBN|value="), c_isbn,
                                             F.lit("}}"))),
        F.lit("}}"), F.lit("{{OGL}}"),
        F.concat(F.lit("[[Category:"), c_category, F.lit("]]")),
        F.when(F.size(subjects) > 0, F.array_join(F.transform(subjects, lambda s: F.concat(
            F.lit("[[Category:"), s, F.lit("]]"))), "\n")))

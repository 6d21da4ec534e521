"""Bird-recording and photo-album ingest jobs, link harvesting and fetch-list merging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import underscored
from ..operators import ingest
from ..sources import api
from ..sources.catalog import NS_FILE, Catalog

RECORDING_COMMENT = "Batch upload of bird recordings"
ALBUM_COMMENT = "Batch upload of album photos"
# Album licence: the item licence text that is accepted, and its template.
ALBUM_LICENCE = ("by-sa", "{{Cc-by-sa-3.0}}")
WHITE_SPACE = r"\p{IsWhite_Space}"
# Replacements in album file names, applied in order, each to the previous output.
ALBUM_SUBSTITUTIONS = (("\u3000", " "), (" _", " "), (r"[\t:]", " "), ("#", "-"), (WHITE_SPACE + "{2,}", " "), ("IMG_?", ""),
                       (r"[\[{「]", "("), (r"[\]}」]", ")"), (" _", " "))


def recordings(cat: Catalog) -> DataFrame:
    return api.explode_recordings(api.parse_recording_pages(cat.payload))


def explode_recording_pages(spark: SparkSession, base: str) -> DataFrame:
    return recordings(Catalog(spark, base)).select("url", "page", "position", "id", "ref", "gen", "sp", "en", "rec",
                                                  "lic", "file")


def recording_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Recording API pages that are not valid JSON, with the reason."""
    return api.recording_quarantine(api.parse_recording_pages(Catalog(spark, base).payload))


def normalize_urls(spark: SparkSession, base: str) -> DataFrame:
    return _normalized(Catalog(spark, base))


def _normalized(cat: Catalog) -> DataFrame:
    rec = api.parse_recording_pages(cat.payload)
    ok = rec.where(F.col("j").isNotNull())
    rows = (ok.select("url", F.posexplode(F.coalesce("j.recordings", F.array())).alias("pos", "r"))
            .select("url", (F.col("pos") + 1).cast("int").alias("position"),
                    ingest.absolute_url(F.col("r.file")).alias("source_url"),
                    ingest.absolute_url(F.col("r.url")).alias("page_url")))
    return rows.select("url", "position", "source_url", "page_url")


def recording_licences(spark: SparkSession, base: str) -> DataFrame:
    template, reason = ingest.gate_by_substring(F.col("lic"))
    return recordings(Catalog(spark, base)).select("url", "position", template.alias("template"),
                                                  reason.alias("reject_reason"))


def _titled(rec: DataFrame) -> DataFrame:
    title = F.concat(F.col("gen"), F.lit(" "), F.col("sp"), F.lit(" - "), F.col("en"), F.lit(" XC"), F.col("ref"))
    return rec.withColumn("_title", title).withColumn("filename", F.concat(F.col("_title"), F.lit(".mp3")))


def _with_exists(rec: DataFrame, wiki_page: DataFrame) -> DataFrame:
    files = wiki_page.where(F.col("page_namespace") == NS_FILE).select(F.col("page_title").alias("_t")).distinct()
    cands = rec.select("url", "position", F.explode(F.array(
        underscored(F.concat(F.col("_title"), F.lit(".mp3"))),
        underscored(F.concat(F.col("_title"), F.lit(".ogg"))))).alias("_t"))
    hit = cands.join(files, "_t", "left_semi").select("url", "position").distinct().withColumn("_hit", F.lit(True))
    return (rec.join(hit, ["url", "position"], "left")
            .withColumn("exists", F.coalesce("_hit", F.lit(False))).drop("_hit"))


def recording_filenames(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return _with_exists(_titled(recordings(cat)), cat.wiki_page).select("url", "position", "filename", "exists")


def exclude_known_ids(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return ingest.exclude_known_recording_ids(recordings(cat), cat.wiki_page).select("url", "position", "ref", "hits",
                                                                                    "keep")


def recording_description() -> F.Column:
    """Description page of a recording; values of 2 characters or fewer are left out."""
    def field(name, c):
        return F.when(F.length(F.col(c)) > 2, F.concat(F.lit(f"|{name}="), F.col(c)))
    loc = F.when((F.length("lat") > 0) & (F.length("lng") > 0),
                 F.concat(F.lit("{{Location dec|"), F.col("lat"), F.lit("|"), F.col("lng"), F.lit("}}")))
    return F.concat_ws("\n", F.lit("{{Information"),
                       F.concat(F.lit("|description="), F.col("en"), F.lit(" ("), F.col("gen"), F.lit(" "), F.col("sp"),
                                F.lit(")")),
                       field("recordist", "rec"), field("country", "cnt"), field("location", "loc"),
                       field("type", "type"), F.concat(F.lit("|source="), F.col("page_url")), F.lit("}}"), loc,
                       F.col("template"), F.concat(F.lit("[[Category:"), F.col("gen"), F.lit(" "), F.col("sp"),
                                                   F.lit("]]")))


def recording_ingest_manifest(spark: SparkSession, base: str, batch_id: int = 1) -> DataFrame:
    """``(batch_id, url, position, source, filename, description, comment, outcome)`` for every recording."""
    cat = Catalog(spark, base)
    rec = _with_exists(_titled(recordings(cat)), cat.wiki_page)
    rec = ingest.exclude_known_recording_ids(rec, cat.wiki_page)
    template, reason = ingest.gate_by_substring(F.col("lic"))
    rec = (rec.withColumn("template", template).withColumn("reject_reason", reason)
           .join(_normalized(cat), ["url", "position"]))
    outcome = (F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
               .when(F.col("filename").isNull(), F.lit("incomplete"))
               .when(F.col("exists"), F.lit("name_exists"))
               .when(~F.col("keep"), F.lit("known_id"))
               .otherwise(F.lit("accepted")))
    ok = outcome == "accepted"
    return rec.select(F.lit(batch_id).cast("long").alias("batch_id"), "url", "position",
                      F.when(ok, F.col("source_url")).alias("source"), "filename",
                      F.when(ok, recording_description()).alias("description"),
                      F.lit(RECORDING_COMMENT).alias("comment"), outcome.alias("outcome"))


def album_records(spark: SparkSession, base: str) -> DataFrame:
    return api.album_items(Catalog(spark, base).payload)


def number_within(spark: SparkSession, base: str) -> DataFrame:
    w = Window.partitionBy("url").orderBy("thumb", "position")
    return album_records(spark, base).select("url", "position", F.row_number().over(w).cast("int").alias("ordinal"))


def album_filename(title: Column, album: Column, ordinal: Column) -> Column:
    """The item's title, the album's and the item's number; items with a camera's title have the album's only."""
    title, album = F.coalesce(title, F.lit("")), F.coalesce(album, F.lit(""))
    own = ingest.trim_ends(F.regexp_replace(title, r"\.jpg|\.JPG", ""), rf"{WHITE_SPACE}_")
    stem = F.when(title.contains("DSC"), ingest.trim_ends(album, rf"{WHITE_SPACE}_")).otherwise(F.concat(own, F.lit(" "), album))
    return ingest.rewrite_text(F.concat(stem, F.lit(" "), ordinal.cast("string"), F.lit(".jpg")), ALBUM_SUBSTITUTIONS)


def named_album_items(payload: DataFrame) -> DataFrame:
    """Album items with their number within the album and their target file name."""
    w = Window.partitionBy("url").orderBy("thumb", "position")
    return (api.album_items(payload).withColumn("ordinal", F.row_number().over(w))
            .withColumn("filename", album_filename(F.col("title"), F.col("album"), F.col("ordinal"))))


def album_filenames(spark: SparkSession, base: str) -> DataFrame:
    return named_album_items(Catalog(spark, base).payload).select("url", "position", "filename")


def exclude_known_album_items(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return ingest.known_landed_files(api.album_items(cat.payload), cat.album_media, cat.image)


def album_uploads(cat: Catalog) -> DataFrame:
    """Album items with file name, description and ``outcome``: 'accepted', 'licence' (it must name ``by-sa``),
    or 'duplicate' or 'unchecked' after their landed file."""
    items = named_album_items(cat.payload)
    content = ingest.known_landed_files(items, cat.album_media, cat.image)
    accepted_licence = F.coalesce(F.col("cc").contains(ALBUM_LICENCE[0]), F.lit(False))
    outcome = F.when(~accepted_licence, "licence").when(F.col("status") != "new", F.col("status")).otherwise("accepted")
    description = F.concat_ws("\n", F.lit("{{Information"),
                              F.concat(F.lit("|description="), ingest.clean_markup(F.coalesce("caption", F.lit("")))),
                              F.concat(F.lit("|date="), F.date_format("taken", "yyyy-MM-dd")),
                              F.concat(F.lit("|source="), F.col("url")),
                              F.concat(F.lit("|author="), F.coalesce("author", F.lit(""))),
                              F.lit("}}"), F.lit(ALBUM_LICENCE[1]))
    return (items.join(content, ["url", "position"])
            .withColumn("outcome", outcome).withColumn("description", F.when(F.col("outcome") == "accepted", description)))


def album_ingest_manifest(spark: SparkSession, base: str, batch_id: int = 1) -> DataFrame:
    """``(batch_id, url, position, source, filename, description, comment, outcome)`` for every item.

    Beside items that ``album_uploads`` refuses, those are skipped whose name a file page has or an
    earlier accepted item takes.
    """
    cat = Catalog(spark, base)
    items = (album_uploads(cat).withColumn("order_ms", F.unix_millis("taken"))
             .withColumn("id", F.concat_ws("#", "url", F.col("position").cast("string"))))
    known = ingest.exclude_known_names(items.where("outcome = 'accepted'").select("id", "filename", "order_ms"), cat.wiki_page)
    ok = F.coalesce(F.col("name_status") == "new", F.lit(False))
    return (items.join(known.select("id", F.col("status").alias("name_status")), "id", "left")
            .select(F.lit(batch_id).cast("long").alias("batch_id"), "url", "position",
                    F.when(ok, F.regexp_replace("thumb", "/s72/", "/s0/")).alias("source"), "filename",
                    F.when(ok, F.col("description")).alias("description"), F.lit(ALBUM_COMMENT).alias("comment"),
                    F.when(ok | F.col("name_status").isNull(), F.col("outcome")).otherwise(F.col("name_status")).alias("outcome")))


def harvest_links(spark: SparkSession, base: str) -> DataFrame:
    return api.harvest_links(Catalog(spark, base).payload)


def distinct_discoveries(spark: SparkSession, base: str) -> DataFrame:
    return api.distinct_discoveries(Catalog(spark, base).payload)

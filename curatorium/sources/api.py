"""JSON API pages and HTML pages with embedded records, parsed with declared schemas.

``from_json`` runs in the JVM over each body; a body that is not one valid JSON object yields null
and is quarantined with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .catalog import latest_payloads

RECORDING_FIELDS = ("id", "gen", "sp", "en", "rec", "cnt", "loc", "type", "lat", "lng", "file", "url", "lic")
RECORDINGS_SCHEMA = ("numPages STRING, page STRING, recordings ARRAY<STRUCT<"
                     + ", ".join(f"{f}: STRING" for f in RECORDING_FIELDS) + ">>")
ALBUM_SCHEMA = ("title STRING, author ARRAY<STRUCT<name: STRING, uri: STRING>>, items ARRAY<STRUCT<title: STRING, "
                "htmlCaption: STRING, timestamp: STRING, cc: STRING, media: STRUCT<thumbnail: ARRAY<STRUCT<url: STRING>>>>>")
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
# The script literal holding an album's record: the JSON after the marker, up to the ';' ending the script.
ALBUM_RECORD = r"(?s)_feedPhotos = (.*?);\s*</script>"


def strict_json(text: Column, schema: str) -> Column:
    """The single JSON object that ``text`` holds; null if it is not valid or anything follows it.

    Read as the only element of an array, an object with content after it does not parse.
    """
    whole = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"ARRAY<STRUCT<{schema}>>", JSON_OPTIONS)
    return F.when(F.size(whole) == 1, F.get(whole, F.lit(0)))


def parse_recording_pages(payload: DataFrame) -> DataFrame:
    latest = latest_payloads(payload.where(F.col("source") == "recordings"), tie="longest")
    return latest.select("url", "fetched_at", strict_json(F.col("body"), RECORDINGS_SCHEMA).alias("j"))


def recording_quarantine(parsed: DataFrame) -> DataFrame:
    return (parsed.where(F.col("j").isNull())
            .select("url", "fetched_at", F.lit("invalid_json").alias("reason")))


def explode_recordings(parsed: DataFrame) -> DataFrame:
    """One row per element of ``recordings``: ``(url, page, position, ref, <fields>)``; the
    element's own ``url`` field becomes ``item_url``."""
    ok = parsed.where(F.col("j").isNotNull())
    return (ok.select("url", F.col("j.page").try_cast("int").alias("page"), F.posexplode(F.coalesce("j.recordings", F.array()))
                      .alias("pos", "r"))
            .select("url", "page", (F.col("pos") + 1).cast("int").alias("position"),
                    F.regexp_replace("r.id", r"\D", "").alias("ref"),
                    *[F.col(f"r.{f}").alias("item_url" if f == "url" else f) for f in RECORDING_FIELDS]))


def album_items(payload: DataFrame) -> DataFrame:
    """One row per item of each album page's embedded record (latest fetch per url)."""
    latest = latest_payloads(payload.where(F.col("source") == "album"), tie="longest")
    record = F.regexp_extract("body", ALBUM_RECORD, 1)
    parsed = latest.select("url", strict_json(record, ALBUM_SCHEMA).alias("j"))
    ok = parsed.where(F.col("j").isNotNull() & F.col("j.items").isNotNull())
    return (ok.select("url", F.col("j.title").alias("album"), F.get(F.col("j.author"), 0)["name"].alias("author"),
                      F.posexplode("j.items").alias("pos", "i"))
            .select("url", (F.col("pos") + 1).cast("int").alias("position"), "album", "author",
                    F.col("i.title").alias("title"), F.col("i.htmlCaption").alias("caption"), F.col("i.cc").alias("cc"),
                    F.timestamp_millis(F.col("i.timestamp").try_cast("long")).alias("taken"),
                    F.get(F.col("i.media.thumbnail"), 0)["url"].alias("thumb")))


def harvest_links(payload: DataFrame, sources=("album", "drug", "member")) -> DataFrame:
    """``(url, position, attr, link)``: every ``href="..."`` and ``src="..."`` in document order,
    after script elements and comments are cut out."""
    latest = latest_payloads(payload.where(F.col("source").isin(*sources)), tie="longest")
    text = F.regexp_replace("body", r"(?is)<script\b.*?</script>|<!--.*?-->", "")
    found = F.regexp_extract_all(text, F.lit(r"(?<![\w-])((?:href|src)=\"[^\"]*\")"), 1)
    return (latest.select("url", F.posexplode(found).alias("pos", "m"))
            .select("url", (F.col("pos") + 1).cast("int").alias("position"),
                    F.substring_index("m", "=", 1).alias("attr"),
                    F.regexp_extract("m", r"^[a-z]+=\"(.*)\"$", 1).alias("link")))


def distinct_discoveries(payload: DataFrame) -> DataFrame:
    """``(url, source, first_fetched, sightings)``: each url's first sighting and how often it was fetched."""
    return (payload.groupBy("url")
            .agg(F.min(F.struct("fetched_at", "source")).alias("_f"), F.count(F.lit(1)).alias("sightings"))
            .select("url", F.col("_f.source").alias("source"), F.col("_f.fetched_at").alias("first_fetched"),
                    "sightings"))

"""Record preparation for batch uploads: licence gates, screening, naming, known-item checks.

Source records arrive as rows (one per listed photo, recording, album item or feed entry). These
operators add columns or a ``reject_reason`` and never drop a record silently, so a run can
report what it skipped and why. All work is JVM-side column expressions, joins and partial
aggregations; batch-level "earliest wins" checks use ``min(struct)`` aggregations, which
combine map-side, instead of windows over a possibly huge group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import col, underscored
from ..sources.catalog import NS_FILE

# Photo licence codes accepted for upload and the template each one becomes. ``{username}``
# stands for the owner's user name.
PHOTO_LICENCES = {
    "4": "{{CC-BY-2.0}}",
    "5": "{{CC-BY-SA-2.0}}",
    "7": "{{Flickr-no known copyright restrictions}}",
    "9": "{{CC0}}",
    "10": "{{PD-user|1={username}}}",
}

# Title prefixes a camera writes by default; such titles say nothing about the picture.
CAMERA_TITLE = r"^(CIMG|SAM_|GEDC|SONY DSC|_MG_|Image|IMG|DSC|\d{6})"

# File-name substitutions, applied in order, each to the previous output.
FILENAME_SUBSTITUTIONS = (
    (r"[/|:#]", "-"),
    (r"&[Cc].?;", "etc"),
    (r"& ", "and "),
    (r"[\[{]", "("),
    (r"[\]}]", ")"),
    (r"\.;|,;|;;", ";"),
    (r" ; ", "; "),
    (r"[_ ]{2,}", " "),
    (r"-{2,}", "-"),
)

MISSING_DESCRIPTION = "{{Description missing}}"
# Posted times above this are epoch milliseconds rather than seconds.
MILLIS_THRESHOLD = 100_000_000_000


def distinct_records(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per key; rows sharing a key are exact copies, so any one will do."""
    return df.dropDuplicates([key])


def gate_licences(records: DataFrame, licences: dict[str, str] = PHOTO_LICENCES, code: str = "license",
                  username: Column | None = None) -> DataFrame:
    """Adds ``template`` (null when refused) and ``reject_reason`` ('licence' or null).

    The licence table is compiled into one ``when`` chain: it is a fixed, tiny mapping, so it
    costs nothing per row and needs no join.
    """
    user = username if username is not None else F.col("owner.username")
    expr = None
    for value, template in licences.items():
        head, _, tail = template.partition("{username}")
        out = F.concat(F.lit(head), user, F.lit(tail)) if "{username}" in template else F.lit(template)
        hit = F.col(code) == value
        expr = F.when(hit, out) if expr is None else expr.when(hit, out)
    return (records.withColumn("template", expr)
            .withColumn("reject_reason", F.when(~F.col(code).isin(*licences), F.lit("licence"))))


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose predicate is not true (null counts as a failure), else null."""
    return F.coalesce(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in rules])


def photo_screen_rules(licence_ok: Column) -> list[tuple[str, Column]]:
    return [
        ("licence", licence_ok),
        ("group_invite", F.col("title").isNull() | ~F.col("title").contains("Group Invite")),
        ("format", F.col("originalformat") == "jpg"),
    ]


def screen_photos(photos: DataFrame) -> DataFrame:
    """``(id, reject_reason)``: the first failing screening rule of each distinct photo."""
    gated = gate_licences(distinct_records(photos))
    reason = first_failure(photo_screen_rules(F.col("reject_reason").isNull()))
    return gated.select("id", reason.alias("reject_reason"))


def trim_ends(c, chars: str = r"\s_") -> Column:
    """Strip white space and underscores (or ``chars``) from both ends."""
    return F.regexp_replace(col(c), rf"^[{chars}]+|[{chars}]+$", "")


def repair_title(title: Column, description: Column, fallback: Column) -> Column:
    """Replace a camera-default or under-3-character title with the description's first line,
    or with ``fallback`` when that line is too short or is itself a camera stamp."""
    t, d = F.coalesce(title, F.lit("")), F.coalesce(description, F.lit(""))
    bad = t.rlike(CAMERA_TITLE) | (F.length(t) < 3)
    first_line = F.substring_index(d, "\n", 1)
    use_line = (F.length(first_line) > 2) & ~d.startswith("SONY DSC")
    return F.when(~bad, t).when(use_line, trim_ends(first_line)).otherwise(fallback)


def rewrite_text(c, rules: Sequence[tuple[str, str]] = FILENAME_SUBSTITUTIONS) -> Column:
    """Regex substitutions applied in order; nested at plan time, so it is one expression."""
    out = col(c)
    for pattern, replacement in rules:
        out = F.regexp_replace(out, pattern, replacement)
    return out


def cut_at_word(c, limit: int = 200) -> Column:
    """Drop trailing space-separated words until at most ``limit`` characters remain.

    Equivalent to cutting before the last space at or before position ``limit``; a text with
    no such space becomes empty.
    """
    text = col(c)
    head = F.substring(text, 1, limit + 1)
    return F.when(F.length(text) <= limit, text).otherwise(F.regexp_extract(head, r"(?s)^(.*) ", 1))


def photo_filename(clean: Column, photo_id: Column, limit: int = 200, fallback: str = "Photo") -> Column:
    base = cut_at_word(F.coalesce(clean, F.lit("")), limit)
    base = F.when(F.length(base) < 2, F.lit(fallback)).otherwise(base)
    return F.concat(base, F.lit(" ("), photo_id, F.lit(").jpg"))


def posted_millis(posted: Column) -> Column:
    """Epoch milliseconds from a value in seconds, or already in milliseconds when very large."""
    return F.when(posted > MILLIS_THRESHOLD, posted).otherwise(posted * 1000)


def posted_date(posted: Column) -> Column:
    """UTC calendar date of an epoch value; integer day arithmetic, independent of session zone."""
    return F.date_from_unix_date(F.floor(posted_millis(posted) / 86_400_000).cast("int"))


def taken_text(taken: Column) -> Column:
    """``YYYY`` for a month-zero placeholder, ``YYYY-MM-DD`` at midnight, else the text as it is;
    null when the text is not a ``YYYY-MM-DD hh:mm:ss`` time."""
    shaped = taken.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    parsed = F.try_to_timestamp(taken, F.lit("yyyy-MM-dd HH:mm:ss"))
    return (F.when(~shaped, F.lit(None).cast("string"))
            .when(F.substring(taken, 6, 2) == "00", F.substring(taken, 1, 4))
            .when(parsed.isNull(), F.lit(None).cast("string"))
            .when(F.substring(taken, 12, 8) == "00:00:00", F.substring(taken, 1, 10))
            .otherwise(taken))


def first_present_description(description: Column, sets: Column, missing: str = MISSING_DESCRIPTION) -> Column:
    own = F.when(F.trim(F.regexp_replace(description, r"\s", " ")) != "", description)
    first_set = F.when(F.size(sets) > 0, F.get(sets, 0))
    return F.coalesce(own, first_set, F.lit(missing))


def clean_markup(c) -> Column:
    """Tags removed (shortest match), blank-line runs collapsed, white space and underscores trimmed."""
    no_tags = F.regexp_replace(col(c), r"(?s)<.*?>", "")
    collapsed = F.regexp_replace(no_tags, r"\n( *\n)+", "\n")
    return trim_ends(collapsed)


def known_file_titles(wiki_page: DataFrame) -> DataFrame:
    return wiki_page.where(F.col("page_namespace") == NS_FILE).select(F.col("page_title").alias("_title"))


def first_by(df: DataFrame, key: str, order: Sequence[str], value: str) -> DataFrame:
    """``(key, first_<value>)``: ``value`` of the row that is smallest by ``order`` within each key.

    ``min(struct)`` merges partial results map-side, so a key held by a third of all rows is
    reduced in every task before the shuffle.
    """
    return (df.groupBy(key).agg(F.min(F.struct(*[F.col(o) for o in order], F.col(value).alias("_v"))).alias("_m"))
            .select(key, F.col("_m._v").alias(f"first_{value}")))


def exclude_known_names(named: DataFrame, wiki_page: DataFrame) -> DataFrame:
    """Adds ``status``: 'name_exists' when a file page has the name, 'name_repeated' when an
    earlier record (``order_ms``, then ``id``) in the batch already takes it, else 'new'."""
    exists = known_file_titles(wiki_page).distinct().withColumn("_exists", F.lit(True))
    firsts = first_by(named, "filename", ["order_ms", "id"], "id")
    status = (F.when(F.col("_exists"), F.lit("name_exists"))
              .when(F.col("first_id") != F.col("id"), F.lit("name_repeated"))
              .otherwise(F.lit("new")))
    return (named.withColumn("_title", underscored("filename"))
            .join(exists, "_title", "left")
            .join(firsts, "filename")
            .withColumn("status", status)
            .drop("_title", "_exists", "first_id"))


def exclude_known_content(records: DataFrame, image: DataFrame, digest: str = "media_sha1") -> DataFrame:
    """Adds ``duplicate_of``: the smallest catalog file with the same SHA-1, else
    ``batch:<id>`` of the earliest record of the batch with it; and ``duplicate``."""
    with_digest = records.where(F.col(digest).isNotNull()).withColumn("_sha1", F.lower(digest))
    catalog = image.groupBy(F.lower("img_sha1").alias("_sha1")).agg(F.min("img_name").alias("_copy"))
    firsts = first_by(with_digest, "_sha1", ["order_ms", "id"], "id")
    dup_of = F.coalesce(F.col("_copy"),
                        F.when(F.col("first_id") != F.col("id"), F.concat(F.lit("batch:"), F.col("first_id"))))
    return (with_digest.join(catalog, "_sha1", "left").join(firsts, "_sha1")
            .withColumn("duplicate_of", dup_of)
            .withColumn("duplicate", F.col("duplicate_of").isNotNull())
            .drop("_sha1", "_copy", "first_id"))


def known_landed_files(items: DataFrame, media: DataFrame, image: DataFrame) -> DataFrame:
    """``(url, position, status, duplicate_of)``: whether each item's landed file is new.

    ``media`` gives the digest of the file landed from an item's ``thumb``. An item is a 'duplicate' of the
    smallest catalog file with its digest, else of the batch's earliest item with it, named ``batch:<thumb>``;
    it is 'unchecked' without a landed file or digest.
    """
    landed = items.select("url", "position", "thumb").join(media.select("thumb", F.lower("sha1").alias("_sha1")), "thumb", "left")
    catalog = image.groupBy(F.lower("img_sha1").alias("_sha1")).agg(F.min("img_name").alias("_copy"))
    firsts = landed.where(F.col("_sha1").isNotNull()).groupBy("_sha1").agg(F.min(F.struct("url", "position", "thumb")).alias("_first"))
    earlier = (F.col("_first.url") != F.col("url")) | (F.col("_first.position") != F.col("position"))
    status = F.when(F.col("_sha1").isNull(), "unchecked").when(F.col("duplicate_of").isNotNull(), "duplicate").otherwise("new")
    return (landed.join(catalog, "_sha1", "left").join(firsts, "_sha1", "left")
            .withColumn("duplicate_of", F.coalesce("_copy", F.when(earlier, F.concat(F.lit("batch:"), F.col("_first.thumb")))))
            .select("url", "position", status.alias("status"), "duplicate_of"))


def mentioned_ids(wiki_page: DataFrame, page_text: DataFrame, pattern: str = r"\d{6,}") -> DataFrame:
    """``(token, n_files)``: number of file pages whose title or text mentions each ID token."""
    files = wiki_page.where(F.col("page_namespace") == NS_FILE).select("page_id", "page_title")
    texts = files.join(page_text.select("page_id", "text"), "page_id", "left")
    tokens = F.array_union(F.regexp_extract_all("page_title", F.lit(f"({pattern})"), 1),
                           F.coalesce(F.regexp_extract_all("text", F.lit(f"({pattern})"), 1), F.array()))
    return (texts.select("page_id", F.explode(F.array_distinct(tokens)).alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("n_files")))


def exclude_known_ids(records: DataFrame, mentions: DataFrame, key: str, max_hits: int) -> DataFrame:
    """Records whose ``key`` is mentioned by at most ``max_hits`` catalog files."""
    hits = mentions.where(F.col("n_files") > max_hits).select(F.col("token").alias(key))
    return records.join(hits, key, "left_anti")


def photo_id_mentions(photo: DataFrame, wiki_page: DataFrame, page_text: DataFrame, new_page: DataFrame) -> DataFrame:
    """``(id, hits, keep)``: how many catalog files mention each photo's id in their title or text.

    A mention is a whole run of digits. Runs are taken from all titles and texts, and those as long as
    some id are joined with the ids, so only mentions of known photos meet their file pages.
    """
    ids = photo.select("id").distinct()
    shortest, longest = ids.agg(F.min(F.length("id")), F.max(F.length("id"))).first()
    is_file = F.col("page_namespace") == NS_FILE
    new = new_page.where(is_file)
    written = (wiki_page.where(is_file).select("page_id", F.col("page_title").alias("s")).union(page_text.select("page_id", "text"))
               .union(new.select("page_id", F.concat_ws(" ", "page_title", "text"))))
    runs = (written.select("page_id", F.explode(F.array_distinct(F.regexp_extract_all("s", F.lit("[0-9]+"), F.lit(0)))).alias("id"))
            .where(F.length("id").between(shortest or 0, longest or 0)))
    files = wiki_page.where(is_file).select("page_id").union(new.select("page_id"))
    hits = runs.join(ids, "id").join(files, "page_id", "left_semi").groupBy("id").agg(F.count_distinct("page_id").alias("hits"))
    return ids.join(hits, "id", "left").select("id", F.coalesce("hits", F.lit(0)).alias("hits"), F.col("hits").isNull().alias("keep"))


def run_summary(outcomes: DataFrame, outcome: str = "outcome") -> DataFrame:
    """``(outcome, n)``: records per outcome ('accepted' or a reject reason)."""
    return outcomes.groupBy(outcome).agg(F.count(F.lit(1)).alias("n"))


def triage_failures(attempts: DataFrame) -> DataFrame:
    """Adds ``action`` (done, retry, force, skip, wrong_format, redownload) and ``wait_s``.

    Rules are tried in order on ``code + ' ' + message`` and the attempt count; rate limits
    wait a growing number of seconds, capped at five minutes.
    """
    s = F.concat(F.coalesce(F.col("code"), F.lit("")), F.lit(" "), F.col("message"))
    n = F.col("attempt")

    def has(*words: str) -> Column:
        return reduce(lambda a, b: a | b, [s.contains(w) for w in words])

    action = (F.when(F.col("code") == "ok", "done")
              .when(has("ratelimited"), "retry")
              .when(has("429"), "retry")
              .when(has("was-deleted", "fileexists-shared-forbidden", "fileexists-no-change"), "skip")
              .when(has("exists"), F.when(n > 10, "skip").otherwise("force"))
              .when(has("image/png", "image/tiff"), "wrong_format")
              .when(has("verification-error", "chunk-too-small"), F.when(n > 1, "redownload").otherwise("retry"))
              .when(n > 4, "skip")
              .when(F.lower(s).contains("duplicate") | F.lower(s).contains("nochange"), "skip")
              .otherwise("retry"))
    wait = (F.when(F.col("code") == "ok", 0)
            .when(has("ratelimited"), F.least(60 * n, F.lit(300)))
            .when(has("429"), F.least(30 * n, F.lit(300)))
            .when(action == "retry", 1).otherwise(0))
    return attempts.withColumn("action", action).withColumn("wait_s", wait.cast("int"))


# Recording licence URLs accepted for upload: the URL part to look for and its template.
RECORDING_LICENCES = (("by-sa/4", "{{Cc-by-sa-4.0}}"), ("by-sa/3", "{{Cc-by-sa-3.0}}"))
AUDIO_BASE = "https://audio.example.org"


def absolute_url(c, base: str = AUDIO_BASE) -> Column:
    """``https:`` before a protocol-relative URL, ``base`` before a bare path, else unchanged."""
    u = col(c)
    return (F.when(u.startswith("//"), F.concat(F.lit("https:"), u))
            .when(u.startswith("/"), F.concat(F.lit(base), u))
            .otherwise(u))


def gate_by_substring(c, rules=RECORDING_LICENCES) -> tuple[Column, Column]:
    """``(template, reject_reason)``: the first rule whose text occurs in ``c``; else 'licence'."""
    template = None
    for part, t in rules:
        hit = col(c).contains(part)
        template = F.when(hit, F.lit(t)) if template is None else template.when(hit, F.lit(t))
    return template, F.when(template.isNull(), F.lit("licence"))


def audio_mentions(wiki_page: DataFrame) -> DataFrame:
    """``(ref, hits)``: distinct audio files whose title mentions ``XC<ref>`` not followed by a digit."""
    audio = wiki_page.where((F.col("page_namespace") == NS_FILE)
                            & F.lower("page_title").rlike(r"\.(mp3|ogg|oga)$")).select("page_id", "page_title")
    return (audio.select("page_id", F.explode(F.array_distinct(F.regexp_extract_all("page_title", F.lit(r"XC(\d*)"), 1)))
                         .alias("ref"))
            .groupBy("ref").agg(F.count_distinct("page_id").alias("hits")))


def exclude_known_recording_ids(recordings: DataFrame, wiki_page: DataFrame, max_hits: int = 1) -> DataFrame:
    """Adds ``hits`` and ``keep``: at most ``max_hits`` catalog mentions and the first sighting of
    the ref in the batch (smallest page, then position, then url). Rows without a ref are kept."""
    firsts = (recordings.groupBy("ref").agg(F.min(F.struct("page", "position", "url")).alias("_first")))
    first_here = ((F.col("_first.page").eqNullSafe(F.col("page"))) & (F.col("_first.position") == F.col("position"))
                  & (F.col("_first.url") == F.col("url")))
    hits = F.coalesce(F.col("hits"), F.lit(0)).cast("long")
    return (recordings.join(audio_mentions(wiki_page), "ref", "left").join(firsts, "ref", "left")
            .withColumn("hits", hits).withColumn("keep", (hits <= max_hits) & (first_here | F.col("ref").isNull())).drop("_first"))

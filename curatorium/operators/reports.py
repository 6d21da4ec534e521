"""Dashboard reports over a project's scope, for every project at once.

Each report groups by ``project`` instead of looping over requests. Large inputs are reduced
before they meet the scope: revisions are de-duplicated on ``rev_id`` (an evenly spread key)
and then counted per page with map-side partial aggregation, so a page or user holding a third
of all rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import top_k_per
from ..sources.catalog import NS_FILE

# Categories that describe upload or licence bookkeeping rather than content.
MAINTENANCE_PATTERN = ("Files_from|CC-BY|Files_with|test_|Uploaded_with|Self-pub|Items_with_OTRS|GFDL|FAL|PD-|"
                       "uploaded_by_|Flickr_images_reviewed|Flickr_images_uploaded")
# Default bot test: the user name contains 'bot' or 'Bot' anywhere.
BOT_PATTERN = "bot|Bot"
# Edit-count tiers: label, lowest count; listed from the top tier down.
TIERS = (("1000+", 1000), ("100+", 100), ("10+", 10), ("under 10", 1))
# Tiers left out of a rendered report when nobody is in them.
HIDE_WHEN_EMPTY = ("1000+", "100+")


def files_only(members: DataFrame) -> DataFrame:
    return members.where(F.col("page_namespace") == NS_FILE)


def human_edits(revision: DataFrame, bot_pattern: str = BOT_PATTERN) -> Column:
    return F.col("rev_user_text").isNotNull() & ~F.col("rev_user_text").rlike(bot_pattern)


def distinct_revisions(revision: DataFrame) -> DataFrame:
    """Revisions with repeated dump rows removed (rows sharing rev_id are copies)."""
    return revision.select("rev_id", "rev_page", "rev_user_text").dropDuplicates(["rev_id"])


def edits_of(members: DataFrame, revision: DataFrame) -> DataFrame:
    """Revisions of member pages only, so that later shuffles leave out the rest of the history."""
    return revision.join(members.select(F.col("page_id").alias("rev_page")), "rev_page", "left_semi")


def edits_per_page_user(revision: DataFrame, bot_pattern: str | None = BOT_PATTERN) -> DataFrame:
    """``(rev_page, user, edits)``: distinct revisions per page and user, bots optionally removed."""
    rev = revision if bot_pattern is None else revision.where(human_edits(revision, bot_pattern))
    return (distinct_revisions(rev)
            .groupBy("rev_page", F.col("rev_user_text").alias("user"))
            .agg(F.count(F.lit(1)).alias("edits")))


def popular_categories(members: DataFrame, categorylinks: DataFrame, scope: DataFrame,
                       exclude_pattern: str = MAINTENANCE_PATTERN, min_total: int = 2, k: int = 100) -> DataFrame:
    """``(project, rank, category, total)``: other categories shared by the most member pages."""
    links = categorylinks.select(F.col("cl_from").alias("page_id"), F.col("cl_to").alias("category"))
    if exclude_pattern:
        links = links.where(~F.col("category").rlike(exclude_pattern))
    totals = (members.select("project", "page_id").join(links, "page_id")
              .join(scope.select("project", "category"), ["project", "category"], "left_anti")
              .groupBy("project", "category").agg(F.count(F.lit(1)).alias("total"))
              .where(F.col("total") >= min_total))
    return (top_k_per(totals, ["project"], [F.col("total").desc(), F.col("category").asc()], k)
            .select("project", "rank", "category", "total"))


def contributor_counts(members: DataFrame, revision: DataFrame, bot_pattern: str = BOT_PATTERN,
                       files: bool = True) -> DataFrame:
    """``(project, user, edits)``: distinct revisions per non-bot user on the project's files
    (or on all its pages when ``files`` is false)."""
    files = (files_only(members) if files else members).select("project", "page_id")
    per_page = edits_per_page_user(edits_of(files, revision), bot_pattern)
    files = files.withColumnRenamed("page_id", "rev_page")
    return (per_page.join(files, "rev_page")
            .groupBy("project", "user").agg(F.sum("edits").alias("edits")))


def tier_of(edits: Column, tiers=TIERS) -> Column:
    expr = None
    for label, low in tiers:
        expr = F.when(edits >= low, F.lit(label)) if expr is None else expr.when(edits >= low, F.lit(label))
    return expr


def contributor_tiers(counts: DataFrame, projects: DataFrame, tiers=TIERS,
                      hide_when_empty=HIDE_WHEN_EMPTY) -> DataFrame:
    """``(project, tier, users, names, shown)``: every tier of every project, empty ones included.

    Names are ordered by edits descending, then name; ordering a struct of (-edits, name)
    lets one ``sort_array`` do it after a partial ``collect_list``.
    """
    grouped = (counts.withColumn("tier", tier_of(F.col("edits"), tiers))
               .groupBy("project", "tier")
               .agg(F.count(F.lit(1)).alias("users"),
                    F.sort_array(F.collect_list(F.struct((-F.col("edits")).alias("k"),
                                                         F.col("user").alias("u")))).alias("_ranked")))
    grid = projects.select("project", F.explode(F.array(*[F.lit(t[0]) for t in tiers])).alias("tier"))
    users = F.coalesce(F.col("users"), F.lit(0).cast("long"))
    return (grid.join(grouped, ["project", "tier"], "left")
            .select("project", "tier", users.alias("users"),
                    F.coalesce(F.transform("_ranked", lambda x: x["u"]),
                               F.array().cast("array<string>")).alias("names"),
                    (~((users == 0) & F.col("tier").isin(*hide_when_empty))).alias("shown")))


def distinct_uses(globalimagelinks: DataFrame) -> DataFrame:
    """Uses on other wikis with repeated rows removed."""
    return globalimagelinks.select("gil_to", "gil_wiki", "gil_page", "gil_page_namespace", "gil_page_title").distinct()


def use_text(wiki: Column, namespace: Column, title: Column) -> Column:
    """``wiki : ns:title``, or ``wiki : title`` for an article."""
    return F.concat(wiki, F.lit(" : "), F.when(namespace != "", F.concat(namespace, F.lit(":"))).otherwise(F.lit("")),
                    title)


def usage_ranking(members: DataFrame, globalimagelinks: DataFrame, k: int = 24) -> DataFrame:
    """``(project, rank, page_title, uses, use_list)``: the k most used pages of each project.

    Uses are counted per file first (partial aggregation absorbs a very heavily used file),
    ranked, and only the winners' uses are gathered into the text list.
    """
    uses = distinct_uses(globalimagelinks)
    counted = uses.groupBy(F.col("gil_to").alias("page_title")).agg(F.count(F.lit(1)).alias("uses"))
    ranked = top_k_per(members.select("project", "page_title").join(counted, "page_title"),
                       ["project"], [F.col("uses").desc(), F.col("page_title").asc()], k)
    texts = (uses.join(ranked.select("page_title").distinct().withColumnRenamed("page_title", "gil_to"), "gil_to")
             .groupBy(F.col("gil_to").alias("page_title"))
             .agg(F.array_join(F.sort_array(F.collect_list(
                 use_text(F.col("gil_wiki"), F.col("gil_page_namespace"), F.col("gil_page_title")))),
                 " // ").alias("use_list")))
    return ranked.join(texts, "page_title").select("project", "rank", "page_title", "uses", "use_list")


def article_uses(globalimagelinks: DataFrame) -> DataFrame:
    """Distinct ``(gil_to, gil_wiki, gil_page_title)`` article uses on wikis named ``*wiki``."""
    return (globalimagelinks
            .where((F.col("gil_page_namespace") == "") & F.col("gil_wiki").endswith("wiki")
                   & (F.col("gil_wiki") != "wikidata"))
            .select("gil_to", "gil_wiki", "gil_page_title").distinct())


def single_use_files(members: DataFrame, image: DataFrame, globalimagelinks: DataFrame) -> DataFrame:
    """``(project, page_title, link)``: pages with an image row and exactly one article use."""
    single = (article_uses(globalimagelinks)
              .groupBy(F.col("gil_to").alias("page_title"))
              .agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct("gil_wiki", "gil_page_title")).alias("_use"))
              .where(F.col("_n") == 1))
    link = F.concat(F.regexp_replace(F.col("_use.gil_wiki"), "wiki$", ""), F.lit(":"), F.col("_use.gil_page_title"))
    with_image = members.select("project", "page_title").join(
        image.select(F.col("img_name").alias("page_title")), "page_title", "left_semi")
    return with_image.join(single, "page_title").select("project", "page_title", link.alias("link"))


def sample_per_group(df: DataFrame, group: list[str], key: list[str], k: int = 10, seed: int = 0) -> DataFrame:
    """Exactly min(k, n) pseudo-random rows per group, fixed by ``seed`` and the key columns.

    The order is a hash of the seed and the row key, so it does not depend on partitioning.
    """
    order = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    return top_k_per(df, group, [order, *[F.col(c) for c in key]], k, "_pick").drop("_pick")


def least_categorized(members: DataFrame, categorylinks: DataFrame, k: int = 10) -> DataFrame:
    """``(project, page_title, n_categories)``: up to k files at the project's fewest categories."""
    counts = categorylinks.groupBy(F.col("cl_from").alias("page_id")).agg(F.count(F.lit(1)).alias("n_categories"))
    files = files_only(members).select("project", "page_id", "page_title").join(counts, "page_id")
    low = files.groupBy("project").agg(F.min("n_categories").alias("n_categories"))
    at_min = files.join(low, ["project", "n_categories"])
    return (top_k_per(at_min, ["project"], [F.col("page_title").asc()], k, "_r")
            .select("project", "page_title", "n_categories"))


def most_edited(members: DataFrame, revision: DataFrame, k: int = 24, files: bool = True) -> DataFrame:
    """``(project, rank, page_title, edits)``: files (or all pages) with the most distinct revisions,
    bots included."""
    files = (files_only(members) if files else members).select("project", "page_id", "page_title")
    per_page = (distinct_revisions(edits_of(files, revision)).groupBy(F.col("rev_page").alias("page_id"))
                .agg(F.count(F.lit(1)).alias("edits")))
    files = files.join(per_page, "page_id")
    return (top_k_per(files, ["project"], [F.col("edits").desc(), F.col("page_title").asc()], k)
            .select("project", "rank", "page_title", "edits"))


def largest_images(members: DataFrame, image: DataFrame, k: int = 24, min_width: int | None = 1) -> DataFrame:
    """``(project, rank, page_title, width, height, pixels, megapixels)`` by pixel area.

    Area is a 64-bit product; megapixels round half up with integer arithmetic.
    """
    img = image.select(F.col("img_name").alias("page_title"), F.col("img_width").alias("width"),
                       F.col("img_height").alias("height"))
    if min_width is not None:
        img = img.where(F.col("width") >= min_width)
    sized = (members.select("project", "page_title").join(img, "page_title")
             .withColumn("pixels", F.col("width") * F.col("height")))
    mp = F.expr("(pixels + 500000) div 1000000")
    return (top_k_per(sized, ["project"], [F.col("pixels").desc(), F.col("page_title").asc()], k)
            .select("project", "rank", "page_title", "width", "height", "pixels", mp.alias("megapixels")))


def approx_distinct_contributors(members: DataFrame, revision: DataFrame, bot_pattern: str = BOT_PATTERN,
                                 rsd: float = 0.01) -> DataFrame:
    """``(project, approx_users)``: HyperLogLog estimate of distinct non-bot editors of files in scope."""
    pairs = (revision.where(human_edits(revision, bot_pattern))
             .select("rev_page", F.col("rev_user_text").alias("user")).distinct())
    files = files_only(members).select("project", F.col("page_id").alias("rev_page"))
    return (pairs.join(files, "rev_page").groupBy("project")
            .agg(F.approx_count_distinct("user", rsd).alias("approx_users")))


def utc_month(time: Column) -> Column:
    """First day of a timestamp's month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int")), "month")


def project_history(members: DataFrame, image: DataFrame, revision: DataFrame, bot_pattern: str = BOT_PATTERN) -> DataFrame:
    """``(project, month, uploads, files_total, edits, editors, new_editors)``: how each project grew.

    Months run without gaps from the project's first upload or edit to its last. Edits are those of
    ``contributor_counts``; an editor is new in the month of their first edit in the project.
    """
    files = files_only(members).select("project", "page_id", "page_title")
    uploads = (image.select(F.col("img_name").alias("page_title"), utc_month(F.col("img_timestamp")).alias("month"))
               .join(files, "page_title").groupBy("project", "month").agg(F.count(F.lit(1)).alias("uploads")))
    edits = (edits_of(files, revision.where(human_edits(revision, bot_pattern) & F.col("rev_timestamp").isNotNull())).dropDuplicates(["rev_id"])
             .join(files.select("project", F.col("page_id").alias("rev_page")), "rev_page")
             .groupBy("project", "rev_user_text", utc_month(F.col("rev_timestamp")).alias("month")).agg(F.count(F.lit(1)).alias("edits")))
    active = edits.groupBy("project", "month").agg(F.sum("edits").alias("edits"), F.count(F.lit(1)).alias("editors"))
    joined = (edits.groupBy("project", "rev_user_text").agg(F.min("month").alias("month"))
              .groupBy("project", "month").agg(F.count(F.lit(1)).alias("new_editors")))
    known = uploads.join(active, ["project", "month"], "full").join(joined, ["project", "month"], "left")
    months = (known.groupBy("project").agg(F.min("month").alias("first"), F.max("month").alias("last"))
              .select("project", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    so_far = Window.partitionBy("project").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = months.join(known, ["project", "month"], "left").fillna(0, ["uploads", "edits", "editors", "new_editors"])
    return filled.select("project", "month", "uploads", F.sum("uploads").over(so_far).alias("files_total"), "edits", "editors", "new_editors")

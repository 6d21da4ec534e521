"""Dashboard jobs: read the report requests, expand each scope and compute the reports.

Each function takes a session and the folder holding the tables, and returns a lazy DataFrame.
The scope is computed once per job and shared by every report built from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import spaced
from ..operators import render, reports, scope
from ..sources import payloads
from ..sources.catalog import Catalog


def _scope(cat: Catalog, shared: bool = False) -> tuple[DataFrame, DataFrame]:
    """The expanded scope and its member pages. With ``shared``, both are checkpointed once so
    that the many reports built from them read the result instead of recomputing it."""
    expanded = scope.expand_project_scope(cat.projects, cat.wiki_page, cat.categorylinks)
    members = scope.scope_members(expanded, cat.wiki_page, cat.categorylinks)
    if shared:
        expanded, members = expanded.checkpoint(), members.checkpoint()
    return expanded, members


def expand_project_scope(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return scope.expand_project_scope(cat.projects, cat.wiki_page, cat.categorylinks)


def scope_members(spark: SparkSession, base: str) -> DataFrame:
    return _scope(Catalog(spark, base))[1]


def popular_categories(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    expanded, members = _scope(cat)
    return reports.popular_categories(members, cat.categorylinks, expanded)


def contributor_counts(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return reports.contributor_counts(_scope(cat)[1], cat.revision)


def contributor_tiers(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return reports.contributor_tiers(reports.contributor_counts(_scope(cat)[1], cat.revision), cat.projects)


def usage_ranking(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return reports.usage_ranking(_scope(cat)[1], cat.globalimagelinks)


def single_use_files(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return reports.single_use_files(_scope(cat)[1], cat.image, cat.globalimagelinks)


def single_use_sample(spark: SparkSession, base: str, seed: int = 20240101) -> DataFrame:
    return reports.sample_per_group(single_use_files(spark, base), ["project"], ["project", "page_title"],
                                    k=10, seed=seed)


def least_categorized(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return reports.least_categorized(_scope(cat)[1], cat.categorylinks)


def most_edited(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return reports.most_edited(_scope(cat)[1], cat.revision)


def largest_images(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return reports.largest_images(_scope(cat)[1], cat.image)


def project_history(spark: SparkSession, base: str) -> DataFrame:
    """Each project's uploads, edits and editors by month."""
    cat = Catalog(spark, base)
    return reports.project_history(_scope(cat)[1], cat.image, cat.revision)


def approx_distinct_contributors(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return reports.approx_distinct_contributors(_scope(cat)[1], cat.revision)


# Report pages under each request's report page, in index order: (report, sub-page, heading).
REPORT_PAGES = (
    ("improvement", "Improvement", "Files to improve"),
    ("most_edited", "Most_edited", "Most edited files"),
    ("largest", "Largest", "Largest images"),
    ("contributors", "Contributors", "Contributors"),
    ("usage", "Usage", "Most used files"),
    ("popular_categories", "Popular_categories", "Popular categories"),
)
# A report with fewer rows than this keeps the page it would replace.
MIN_ROWS = {"usage": 11}
PUBLISH_COMMENT = "Update report"


def _line(df: DataFrame, report: str, section: int, key, line) -> DataFrame:
    return df.select("project", F.lit(report).alias("report"),
                     F.struct(F.lit(section).alias("s"), key.alias("k")).alias("order"), line.alias("line"))


def _frame(projects: DataFrame, report: str, section: int, head: str, foot: str) -> DataFrame:
    """Opening and closing lines of a report section, present even when the section is empty."""
    p = projects.select("project")
    return _line(p, report, section, F.lit(""), F.lit(head)).unionByName(
        _line(p, report, section, F.lit("￿"), F.lit(foot)))


def _rank_key(c: str = "rank"):
    return F.lpad(F.col(c).cast("string"), 6, "0")


def _titled(c: str):
    return F.concat(F.lit("[[:File:"), F.col(c), F.lit("|"), spaced(c), F.lit("]]"))


def report_lines(cat: Catalog, expanded: DataFrame, members: DataFrame, seed: int = 20240101) -> DataFrame:
    """``(project, report, order, line)`` for the six reports of every project."""
    single = reports.sample_per_group(reports.single_use_files(members, cat.image, cat.globalimagelinks),
                                      ["project"], ["project", "page_title"], k=10, seed=seed)
    least = reports.least_categorized(members, cat.categorylinks)
    edited = reports.most_edited(members, cat.revision)
    largest = reports.largest_images(members, cat.image)
    tiers = reports.contributor_tiers(reports.contributor_counts(members, cat.revision), cat.projects)
    usage = reports.usage_ranking(members, cat.globalimagelinks)
    popular = reports.popular_categories(members, cat.categorylinks, expanded)
    p = cat.projects
    tier_order = F.array_position(F.array(*[F.lit(t[0]) for t in reports.TIERS]), F.col("tier"))
    parts = [
        _frame(p, "improvement", 1, "== Used in one article ==\n<gallery>", "</gallery>"),
        _line(single, "improvement", 1, F.col("page_title"),
              render.gallery_line(F.col("page_title"), F.concat(F.lit("[["), F.col("link"), F.lit("]]")))),
        _frame(p, "improvement", 2, "== Fewest categories ==\n<gallery>", "</gallery>"),
        _line(least, "improvement", 2, F.col("page_title"),
              render.gallery_line(F.col("page_title"),
                                  F.format_string("%d categories", F.col("n_categories")))),
        _line(edited, "most_edited", 1, _rank_key(),
              F.concat(F.lit("# "), _titled("page_title"), F.lit(" – "), render.grouped("edits"), F.lit(" edits"))),
        _frame(p, "largest", 1, "<gallery>", "</gallery>"),
        _line(largest, "largest", 1, _rank_key(),
              render.gallery_line(F.col("page_title"), F.format_string(
                  "%s × %s px (%d MP)", render.grouped("width"), render.grouped("height"), F.col("megapixels")))),
        _line(tiers.where("shown"), "contributors", 1, tier_order.cast("string"),
              F.concat(F.lit("== "), F.col("tier"), F.lit(" edits ("), render.grouped("users"), F.lit(" users) ==\n"),
                       F.array_join("names", ", "))),
        _line(usage, "usage", 1, _rank_key(),
              F.concat(F.lit("# "), _titled("page_title"), F.lit(" – "), render.grouped("uses"),
                       F.lit(" uses<br/>"), F.col("use_list"))),
        _line(popular, "popular_categories", 1, _rank_key(),
              F.concat(F.lit("# [[:Category:"), F.col("category"), F.lit("|"), spaced("category"), F.lit("]] – "),
                       render.grouped("total"), F.lit(" files"))),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def render_reports(spark: SparkSession, base: str) -> DataFrame:
    """``(project, report, page_title, text, n_rows)``: six report pages and an index per project.

    ``n_rows`` counts content lines (frames excluded), the measure publishing checks.
    """
    cat = Catalog(spark, base)
    expanded, members = _scope(cat, shared=True)
    lines = report_lines(cat, expanded, members)
    content = lines.where(~F.col("order.k").isin("", "￿"))
    counts = content.groupBy("project", "report").agg(F.count(F.lit(1)).alias("n_rows"))
    texts = render.assemble(lines, ["project", "report"]).drop("n_rows")
    pages = cat.projects.select("project", F.explode(F.array(*[
        F.struct(F.lit(r).alias("report"), F.lit(sub).alias("sub"), F.lit(head).alias("head"))
        for r, sub, head in REPORT_PAGES])).alias("r")).select("project", "r.*")
    reports_df = (pages.join(texts, ["project", "report"], "left").join(counts, ["project", "report"], "left")
                  .join(cat.projects.select("project", "report_page"), "project")
                  .select("project", "report",
                          F.concat(F.col("report_page"), F.lit("/"), F.col("sub")).alias("page_title"),
                          F.concat(F.lit("== "), F.col("head"), F.lit(" ==\n"), F.coalesce("text", F.lit("")))
                          .alias("text"),
                          F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))
    index_lines = "\n".join(f"* [[{{{{FULLPAGENAME}}}}/{sub}|{head}]]" for _, sub, head in REPORT_PAGES)
    index = cat.projects.select("project", F.lit("index").alias("report"), F.col("report_page").alias("page_title"),
                                F.concat(F.lit("== Reports for [[:Category:"), F.col("category"), F.lit("]] ==\n"),
                                         F.lit(index_lines)).alias("text"),
                                F.lit(len(REPORT_PAGES)).cast("long").alias("n_rows"))
    return reports_df.unionByName(index)


def _current_pages(cat: Catalog) -> DataFrame:
    """``(page_title, page_id, old_text)`` of existing pages, titled with their namespace prefix."""
    prefix = F.when(F.col("page_namespace") == 4, F.lit("Project:")).when(F.col("page_namespace") == 2, F.lit("User:"))
    return (cat.wiki_page.where(F.col("page_namespace").isin(2, 4))
            .select("page_id", F.concat(prefix, F.col("page_title")).alias("page_title"))
            .join(cat.page_text.select("page_id", F.col("text").alias("old_text")), "page_id", "left"))


def carry_over_categories(spark: SparkSession, base: str) -> DataFrame:
    """``(project, report, page_title, new_text)``: each new report text with the categories of the
    page it replaces that it lacks."""
    cat = Catalog(spark, base)
    new = render_reports(spark, base)
    return (new.join(_current_pages(cat), "page_title", "left")
            .select("project", "report", "page_title",
                    render.carry_over_categories(F.col("text"), F.col("old_text")).alias("new_text")))


def publish_reports(spark: SparkSession, base: str, min_rows: dict[str, int] | None = None) -> DataFrame:
    """``(project, report, page_title, page_id, action, new_text, comment)``.

    ``action`` is 'create' for a page that does not exist, 'keep' when the new report has
    fewer rows than its minimum (the old page stays), 'unchanged' when the text is the same,
    else 'replace'. Replaced pages keep their old categories (carried over).
    """
    cat = Catalog(spark, base)
    limits = {**MIN_ROWS, **(min_rows or {})}
    new = render_reports(spark, base)
    floor = F.coalesce(F.element_at(F.create_map(*[x for k, v in limits.items() for x in (F.lit(k), F.lit(v))]),
                                    F.col("report")), F.lit(0))
    merged = render.carry_over_categories(F.col("text"), F.col("old_text"))
    action = (F.when(F.col("n_rows") < floor, F.lit("keep"))
              .when(F.col("page_id").isNull(), F.lit("create"))
              .when(merged == F.coalesce(F.col("old_text"), F.lit("")), F.lit("unchanged"))
              .otherwise(F.lit("replace")))
    return (new.join(_current_pages(cat), "page_title", "left")
            .select("project", "report", "page_title", "page_id", action.alias("action"),
                    F.when(action.isin("create", "replace"), merged).alias("new_text"),
                    F.lit(PUBLISH_COMMENT).alias("comment")))


def project_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """The whole dashboard job: every project's seven pages and what publishing does with each."""
    return publish_reports(spark, base)


def single_category_reports(spark: SparkSession, base: str, k_popular: int = 50, k: int = 24) -> DataFrame:
    """``(category, report, n_rows, text)`` for each category named in the usage tool's responses.

    Five reports over one category and no namespace filter: popular categories (top 50, no
    minimum), contributors in all four tiers, most edited, largest (no width filter) and the
    usage tool's own counts.
    """
    cat = Catalog(spark, base)
    usage = payloads.parse_usage(payloads.latest_by_url(cat.payload.where(F.col("source") == "usage")))
    cats = usage.select(F.col("category").alias("project")).where(F.col("project").isNotNull()).distinct()
    expanded = cats.select("project", F.col("project").alias("category"), F.lit(0).alias("depth"))
    members = scope.scope_members(expanded, cat.wiki_page, cat.categorylinks)
    requests = cats.select("project")
    popular = reports.popular_categories(members, cat.categorylinks, expanded, min_total=1, k=k_popular)
    tiers = reports.contributor_tiers(reports.contributor_counts(members, cat.revision, files=False), requests,
                                      hide_when_empty=())
    edited = reports.most_edited(members, cat.revision, k=k, files=False)
    largest = reports.largest_images(members, cat.image, k=k, min_width=None)
    used = (usage.where(F.col("category").isNotNull())
            .select(F.col("category").alias("project"), F.posexplode(F.slice("images", 1, k)).alias("pos", "img"))
            .select("project", (F.col("pos") + 1).alias("rank"), F.col("img._name").alias("name"),
                    F.col("img._usage").try_cast("long").alias("usage")))
    tier_order = F.array_position(F.array(*[F.lit(t[0]) for t in reports.TIERS]), F.col("tier"))
    lines = [
        _line(popular, "popular_categories", 1, _rank_key(),
              F.concat(F.lit("# [[:Category:"), F.col("category"), F.lit("]] – "), render.grouped("total"))),
        _line(tiers, "contributors", 1, tier_order.cast("string"),
              F.concat(F.lit("== "), F.col("tier"), F.lit(" ("), render.grouped("users"), F.lit(") ==\n"),
                       F.array_join("names", ", "))),
        _line(edited, "most_edited", 1, _rank_key(),
              F.concat(F.lit("# [[:"), F.col("page_title"), F.lit("]] – "), render.grouped("edits"))),
        _line(largest, "largest", 1, _rank_key(),
              render.gallery_line(F.col("page_title"), F.format_string("%d MP", F.col("megapixels")))),
        _line(used, "usage", 1, _rank_key(),
              F.concat(F.lit("# [[:File:"), F.col("name"), F.lit("]] – "),
                       F.coalesce(render.grouped("usage"), F.lit("?")))),
    ]
    out = lines[0]
    for part in lines[1:]:
        out = out.unionByName(part)
    return render.assemble(out, ["project", "report"]).select(F.col("project").alias("category"), "report",
                                                               "n_rows", "text")


def usage_from_xml(spark: SparkSession, base: str) -> DataFrame:
    return payloads.usage_from_xml(Catalog(spark, base).payload)

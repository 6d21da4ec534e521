"""Bulk curation: licence rules, redirects, category sync, deduction and pruning, tag suggestions.

Every change comes out as an edit plan ``(page_id, new_text, comment)``; ``apply_edits`` turns
a plan into the next page snapshot. Plans only list pages whose text actually changes, so a
second run after applying a plan gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import spaced, underscored
from ..sources.catalog import NS_CATEGORY, NS_FILE, NS_TEMPLATE

GENERIC_TAG = "{{PD-Gov-Generic}}"
GENERIC_CATEGORY = "PD-Gov-Generic"
HIDDEN_MARKER = "__HIDDENCAT__"
DIFFUSE_MARKER = "{{Categorise}}"
CATEGORY_REDIRECT = r"\{\{Category redirect\|([^}|]*)\}\}"


@dataclass(frozen=True)
class LicenceRule:
    priority: int
    pattern: str
    ignore_case: bool
    template: str
    category: str


# Rules that replace the generic government licence: phrase in the page text, whether case
# is ignored, the specific licence template and the category it implies. Lowest priority wins.
LICENCE_RULES = (
    LicenceRule(1, "Department of Harbours", False, "PD-Harbours", "Works_of_the_Department_of_Harbours"),
    LicenceRule(2, "Coastal Survey Office", False, "PD-Gov-Survey", "Coastal_Survey_Office_works"),
    LicenceRule(3, "Office of Lighthouses", False, "PD-Gov-Lighthouses", "Lighthouse_office_works"),
    LicenceRule(4, "harbour board", True, "PD-Gov-Harbours", "Harbour_board_works"),
    LicenceRule(5, "Naval Photographic Unit", False, "PD-Gov-Navy", "Naval_Photographic_Unit_images"),
    LicenceRule(6, "Survey Office", False, "PD-Gov-Survey", "Coastal_Survey_Office_works"),
)

RULE_SCHEMA = T.StructType([T.StructField("priority", T.IntegerType()), T.StructField("pattern", T.StringType()),
                            T.StructField("ignore_case", T.BooleanType()), T.StructField("template", T.StringType()),
                            T.StructField("category", T.StringType())])


def rules_frame(spark: SparkSession, rules=LICENCE_RULES) -> DataFrame:
    return spark.createDataFrame([(r.priority, r.pattern, r.ignore_case, r.template, r.category) for r in rules],
                                 RULE_SCHEMA)


def first_matching_rule(text: Column, rules) -> Column:
    """Priority of the first rule whose literal pattern occurs in ``text``, as one ``when`` chain."""
    expr = None
    for r in sorted(rules, key=lambda r: r.priority):
        hit = F.lower(text).contains(r.pattern.lower()) if r.ignore_case else text.contains(r.pattern)
        expr = F.when(hit, F.lit(r.priority)) if expr is None else expr.when(hit, F.lit(r.priority))
    return expr


def match_licence_rules(categorylinks: DataFrame, page_text: DataFrame, rules=LICENCE_RULES,
                        tag: str = GENERIC_TAG, category: str = GENERIC_CATEGORY) -> DataFrame:
    """``(page_id, priority, template, category)``: first rule matching each generically tagged page.

    The rule list is compiled into the projection, so all rules are tested in one pass over
    the text instead of one search per rule.
    """
    in_cat = categorylinks.where(F.col("cl_to") == category).select(F.col("cl_from").alias("page_id")).distinct()
    pages = page_text.where(F.col("text").contains(tag)).join(in_cat, "page_id", "left_semi")
    by_priority = {r.priority: r for r in rules}
    prio = first_matching_rule(F.col("text"), rules)
    template = F.element_at(F.create_map(*[x for p, r in by_priority.items() for x in (F.lit(p), F.lit(r.template))]),
                            F.col("priority"))
    cat = F.element_at(F.create_map(*[x for p, r in by_priority.items() for x in (F.lit(p), F.lit(r.category))]),
                       F.col("priority"))
    return (pages.select("page_id", prio.alias("priority")).where(F.col("priority").isNotNull())
            .select("page_id", "priority", template.alias("template"), cat.alias("category")))


def redirect_targets(wiki_page: DataFrame, page_text: DataFrame, namespace: int) -> DataFrame:
    """``(title, target)`` for every page of ``namespace``; target is null when it does not redirect."""
    soft = F.regexp_extract(F.col("text"), CATEGORY_REDIRECT, 1)
    target = F.col("redirect_to")
    if namespace == NS_CATEGORY:
        target = F.coalesce(target, F.when(soft != "", soft))
    return (wiki_page.where(F.col("page_namespace") == namespace).select("page_id", F.col("page_title").alias("title"))
            .join(page_text, "page_id", "left").select("title", target.alias("target")))


def resolve_names(df: DataFrame, column: str, wiki_page: DataFrame, page_text: DataFrame, namespace: int,
                  missing_col: str) -> DataFrame:
    """Replace ``column`` by its redirect target (one hop) and flag names with no page."""
    targets = (redirect_targets(wiki_page, page_text, namespace)
               .select(F.col("title").alias("_title"), "target", F.lit(True).alias("_found")))
    return (df.withColumn("_title", underscored(column))
            .join(targets, "_title", "left")
            .withColumn(missing_col, F.col("_found").isNull())
            .withColumn(column, F.coalesce(F.col("target"), F.col(column)))
            .drop("_title", "target", "_found"))


def resolve_redirects(rules: DataFrame, wiki_page: DataFrame, page_text: DataFrame) -> DataFrame:
    """``(priority, template, template_missing, category, category_missing)`` after one redirect hop.

    Resolution runs on the small rule table, never on the pages, so it is done once per run.
    """
    out = resolve_names(rules.select("priority", "template", "category"), "template", wiki_page, page_text,
                        NS_TEMPLATE, "template_missing")
    out = resolve_names(out, "category", wiki_page, page_text, NS_CATEGORY, "category_missing")
    return out.select("priority", "template", "template_missing", "category", "category_missing")


def has_category(text: Column, name: Column) -> Column:
    """Whether ``text`` holds ``[[Category:name]]`` in either spelling (spaces or underscores)."""
    return (text.contains(F.concat(F.lit("[[Category:"), underscored(name), F.lit("]]")))
            | text.contains(F.concat(F.lit("[[Category:"), spaced(name), F.lit("]]"))))


def _quote_replacement(c: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(c, r"\\", r"\\\\"), r"\$", r"\\\$")


def relicense(pages: DataFrame, resolved: DataFrame, tag: str = GENERIC_TAG,
              marker: str = "relicense-run") -> DataFrame:
    """``(page_id, new_text, comment)``: swap the generic tag for the rule's template, add its category.

    ``pages`` holds ``(page_id, text, priority)``. A doubled template collapses to one, and
    only pages whose text changes are kept.
    """
    t = F.concat(F.lit("{{"), spaced("template"), F.lit("}}"))
    swapped = F.replace(F.col("text"), F.lit(tag), t)
    quoted = F.concat(F.lit(r"\Q"), t, F.lit(r"\E"))
    collapsed = F.regexp_replace(swapped, F.concat(F.lit("(?:"), quoted, F.lit(r"\n)+"), quoted),
                                 _quote_replacement(t))
    cat_line = F.concat(F.lit("\n[[Category:"), underscored("category"), F.lit("]]"))
    new_text = F.when(has_category(collapsed, F.col("category")), collapsed).otherwise(F.concat(collapsed, cat_line))
    comment = f"Relicense: {GENERIC_CATEGORY} replaced by specific tag ({marker})"
    return (pages.join(resolved.select("priority", "template", "category"), "priority")
            .select("page_id", "text", new_text.alias("new_text"))
            .where(F.col("new_text") != F.col("text"))
            .select("page_id", "new_text", F.lit(comment).alias("comment")))


def apply_edits(page_text: DataFrame, plan: DataFrame) -> DataFrame:
    """``(page_id, text, changed)``: the next snapshot. Plan pages take their new text; plan rows
    for unknown pages create pages; all other pages are copied unchanged."""
    old = page_text.select("page_id", F.col("text").alias("_old"), F.lit(True).alias("_exists"))
    new = plan.select("page_id", F.col("new_text").alias("_new"), F.lit(True).alias("_planned"))
    joined = old.join(new, "page_id", "full_outer")
    planned = F.coalesce(F.col("_planned"), F.lit(False))
    text = F.when(planned, F.col("_new")).otherwise(F.col("_old"))
    changed = planned & (F.col("_exists").isNull() | ~F.col("_new").eqNullSafe(F.col("_old")))
    return joined.select("page_id", text.alias("text"), changed.alias("changed"))


# Title of a JPEG that carries an accession number such as ``_(N123)``.
ACCESSION_IN_TITLE = r"_\(N\d+\)"
TIFF_SUFFIXES = ("_original.tif", "_original.tiff")


def pair_variants(wiki_page: DataFrame, pattern: str = ACCESSION_IN_TITLE, suffixes=TIFF_SUFFIXES) -> DataFrame:
    """``(jpeg_id, jpeg_title, tiff_id, tiff_title)``: each numbered JPEG with its preferred TIFF."""
    files = wiki_page.where(F.col("page_namespace") == NS_FILE).select("page_id", "page_title")
    jpegs = files.where(F.col("page_title").endswith(".jpg") & F.col("page_title").rlike(pattern))
    stem = F.expr("substring(page_title, 1, length(page_title) - 4)")
    cands = jpegs.select(F.col("page_id").alias("jpeg_id"), F.col("page_title").alias("jpeg_title"),
                         F.posexplode(F.array(*[F.concat(stem, F.lit(s)) for s in suffixes])).alias("pref", "tiff_title"))
    tiffs = files.select(F.col("page_id").alias("tiff_id"), F.col("page_title").alias("tiff_title"))
    return (cands.join(tiffs, "tiff_title")
            .groupBy("jpeg_id", "jpeg_title")
            .agg(F.min(F.struct("pref", "tiff_id", "tiff_title")).alias("s"))
            .select("jpeg_id", "jpeg_title", "s.tiff_id", "s.tiff_title"))


def hidden_categories(wiki_page: DataFrame, page_text: DataFrame, marker: str = HIDDEN_MARKER) -> DataFrame:
    return (wiki_page.where(F.col("page_namespace") == NS_CATEGORY).select("page_id", F.col("page_title").alias("cl_to"))
            .join(page_text.where(F.col("text").contains(marker)).select("page_id"), "page_id").select("cl_to"))


def sync_categories(pairs: DataFrame, categorylinks: DataFrame, hidden: DataFrame) -> DataFrame:
    """``(page_id, added, n_added)``: visible categories of the paired page that this page lacks."""
    both = (pairs.select(F.col("jpeg_id").alias("page_id"), F.col("tiff_id").alias("other"))
            .unionByName(pairs.select(F.col("tiff_id").alias("page_id"), F.col("jpeg_id").alias("other"))))
    visible = (categorylinks.select("cl_from", "cl_to")
               .join(hidden, "cl_to", "left_anti")
               .where(~F.lower("cl_to").contains("categories")))
    theirs = both.join(visible.withColumnRenamed("cl_from", "other"), "other").select("page_id", "cl_to")
    mine = categorylinks.select(F.col("cl_from").alias("page_id"), "cl_to")
    return (theirs.join(mine, ["page_id", "cl_to"], "left_anti").distinct()
            .groupBy("page_id").agg(F.sort_array(F.collect_list("cl_to")).alias("added"))
            .select("page_id", "added", F.size("added").alias("n_added")))


def category_edit_plan(additions: DataFrame, page_text: DataFrame, comment_prefix: str) -> DataFrame:
    """``(page_id, new_text, comment)`` appending each added category; the comment carries the count."""
    lines = F.array_join(F.transform("added", lambda c: F.concat(F.lit("\n[[Category:"), c, F.lit("]]"))), "")
    return (additions.join(page_text.select("page_id", "text"), "page_id")
            .select("page_id", F.concat(F.coalesce("text", F.lit("")), lines).alias("new_text"),
                    F.format_string(comment_prefix + ": %d categories added", F.col("n_added")).alias("comment")))


def deduce_categories(wiki_page: DataFrame, page_text: DataFrame, max_mentions: int = 2) -> tuple[DataFrame, DataFrame]:
    """Category from the first italic phrase of sparsely categorised files.

    Returns ``(changes, rejects)``: changes are ``(page_id, category, category_exists, new_text)``;
    rejects are ``(page_id, reject_reason)`` for files without a usable phrase.
    """
    files = wiki_page.where(F.col("page_namespace") == NS_FILE).select("page_id")
    mentions = (F.length("text") - F.length(F.replace(F.col("text"), F.lit("Category:"), F.lit("")))) / 9
    sparse = (page_text.join(files, "page_id", "left_semi")
              .where(F.col("text").isNotNull() & (mentions <= max_mentions)))
    phrase = F.regexp_extract("text", r"(?s)''(.*?)''", 0)
    inner = F.regexp_extract("text", r"(?s)''(.*?)''", 1)
    name = underscored(F.trim(F.substring_index(inner, ";", 1)))
    named = sparse.select("page_id", "text", F.when(phrase != "", name).alias("name"))
    rejects = named.where(F.col("name").isNull() | (F.col("name") == "")).select(
        "page_id", F.when(F.col("name").isNull(), "no_italic_phrase").otherwise("empty_name").alias("reject_reason"))
    targets = redirect_targets(wiki_page, page_text, NS_CATEGORY)
    resolved = (named.where(F.col("name") != "")
                .join(targets.withColumnRenamed("title", "name"), "name", "left")
                .select("page_id", "text", F.coalesce("target", "name").alias("category")))
    cats = wiki_page.where(F.col("page_namespace") == NS_CATEGORY).select(
        F.col("page_title").alias("category"), F.lit(True).alias("_exists")).distinct()
    changes = (resolved.where(~has_category(F.col("text"), F.col("category")))
               .join(cats, "category", "left")
               .select("page_id", "category", F.coalesce("_exists", F.lit(False)).alias("category_exists"),
                       F.concat(F.col("text"), F.lit("\n[[Category:"), F.col("category"), F.lit("]]")).alias("new_text")))
    return changes, rejects


def prune_subsumed(categorylinks: DataFrame) -> DataFrame:
    """``(page_id, category, by)``: categories occurring literally inside a longer category of the page.

    Each category is cut into its substrings of the lengths present on the page, and those are
    equi-joined with the page's categories, so the work grows with text length rather than with
    the square of the page's category count.
    """
    links = categorylinks.select(F.col("cl_from").alias("page_id"), F.col("cl_to").alias("category")).distinct()
    lengths = links.groupBy("page_id").agg(F.collect_set(F.length("category")).alias("_lens"))
    cuts = (links.join(lengths, "page_id").select("page_id", F.col("category").alias("by"), F.explode("_lens").alias("len"))
            .where((F.col("len") > 0) & (F.col("len") < F.length("by")))
            .select("page_id", "by", F.explode(F.expr("transform(sequence(1, length(by) - len + 1), s -> substring(by, s, len))")).alias("category")))
    found = cuts.join(links, ["page_id", "category"])
    return (found.groupBy("page_id", "category")
            .agg(F.min(F.struct(F.length("by").alias("l"), F.col("by").alias("b"))).alias("s"))
            .select("page_id", "category", F.col("s.b").alias("by")))


def suggest_categories(photo: DataFrame, wiki_page: DataFrame, page_text: DataFrame, min_length: int = 5,
                       deny_marker: str = HIDDEN_MARKER, diffuse_marker: str = DIFFUSE_MARKER) -> DataFrame:
    """``(id, categories)``: usable existing categories named by each photo's tags, in tag order."""
    tags = (photo.select("id", "tags").dropDuplicates(["id"])
            .select("id", F.posexplode("tags").alias("pos", "tag"))
            .select("id", "pos", F.translate("tag", "=#", "  ").alias("t"))
            .where(F.length("t") >= min_length)
            .select("id", "pos", underscored(F.concat(F.upper(F.substring("t", 1, 1)),
                                                      F.expr("substring(t, 2)"))).alias("title")))
    usable = (wiki_page.where(F.col("page_namespace") == NS_CATEGORY).select("page_id", F.col("page_title").alias("title"))
              .join(page_text.select("page_id", "text"), "page_id", "left")
              .where(~F.coalesce(F.col("text").contains(deny_marker), F.lit(False))
                     & ~F.coalesce(F.col("text").contains(diffuse_marker), F.lit(False)))
              .select("title").distinct())
    return (tags.join(usable, "title")
            .groupBy("id", "title").agg(F.min("pos").alias("pos"))
            .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("pos", "title"))).alias("_s"))
            .select("id", F.transform("_s", lambda s: s["title"]).alias("categories")))

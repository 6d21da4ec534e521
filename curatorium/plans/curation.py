"""Curation jobs: relicensing, JPEG/TIFF category sync, category deduction, pruning, tag suggestions.

Edit plans are written to the shared work folder and returned as written. Applying a plan gives the
next version of the page texts and the revision rows that record it; ``curation_run`` applies all
plans one after the other, each reading the texts that the last one left.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import curate, dedup, snapshots
from ..operators.dedup import exclude_processed as _exclude_processed
from ..session import work_path
from ..sources.catalog import Catalog

RELICENSE_MARKER = "relicense-run"
RUN_TIME = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
RELICENSE_USER = "RelicenseBot"
CURATION_USER = "CurationBot"


def match_licence_rules(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return curate.match_licence_rules(cat.categorylinks, cat.page_text)


def resolve_redirects(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return curate.resolve_redirects(curate.rules_frame(spark), cat.wiki_page, cat.page_text)


def exclude_processed(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    matched = curate.match_licence_rules(cat.categorylinks, cat.page_text)
    return _exclude_processed(matched.select("page_id"), cat.revision, RELICENSE_MARKER)


def written_plan(plan: DataFrame, name: str) -> DataFrame:
    """An edit plan, or a table that several plans read, in the shared work folder."""
    path = f"{work_path(plan.sparkSession, name)}/plan"
    plan.write.parquet(path)
    return plan.sparkSession.read.schema(plan.schema).parquet(path)


def relicense_edit_plan(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return written_plan(_relicense_plan(spark, cat, cat.page_text, cat.revision), "relicense")


def _relicense_plan(spark: SparkSession, cat: Catalog, page_text: DataFrame, revision: DataFrame) -> DataFrame:
    matched = curate.match_licence_rules(cat.categorylinks, page_text)
    todo = _exclude_processed(matched, revision, RELICENSE_MARKER)
    resolved = curate.resolve_redirects(curate.rules_frame(spark), cat.wiki_page, cat.page_text)
    pages = todo.select("page_id", "priority").join(page_text.select("page_id", "text"), "page_id")
    return curate.relicense(pages, resolved, marker=RELICENSE_MARKER)


def _relicensed(spark: SparkSession, base: str) -> snapshots.PageTexts:
    """A store of the folder's page texts with the relicensing plan applied."""
    cat = Catalog(spark, base)
    texts = snapshots.create(cat.page_text, work_path(spark, "page-texts"))
    return texts.apply(_relicense_plan(spark, cat, cat.page_text, cat.revision), cat.revision, RUN_TIME, RELICENSE_USER)


def apply_edits(spark: SparkSession, base: str) -> DataFrame:
    """``(page_id, text, changed)``: the page texts after the relicensing plan, as written."""
    texts = _relicensed(spark, base)
    changed = texts.revisions().select(F.col("rev_page").alias("page_id"), F.lit(True).alias("changed"))
    return texts.read().join(changed, "page_id", "left").select("page_id", "text", F.coalesce("changed", F.lit(False)).alias("changed"))


def relicense_revisions(spark: SparkSession, base: str) -> DataFrame:
    """The revision rows that applying the relicensing plan adds to the history."""
    return _relicensed(spark, base).revisions().drop("version")


def curation_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """``(page_id, new_text, plans)``: pages that a full curation run changes, and the plans that did, in order.

    The page texts go to a store under ``out`` (by default in the shared work folder). Each plan reads
    them as the plans before left them, so a page keeps all its edits. Pages without text stay as they are.
    """
    cat = Catalog(spark, base)
    texts = snapshots.create(cat.page_text, out or work_path(spark, "page-texts"))
    # The long edit history is read once for all plans and edits.
    history = written_plan(dedup.marked_history(cat.revision, (RELICENSE_MARKER, dedup.DUPLICATE_MARKER)), "history")
    plans = (("relicense_edit_plan", lambda pages: _relicense_plan(spark, cat, pages, history)),
             ("sync_variant_categories", lambda pages: _sync_plan(cat, pages)),
             ("deduce_categories", lambda pages: curate.deduce_categories(cat.wiki_page, pages)[0].select(
                 "page_id", "new_text", F.concat(F.lit("Add deduced category "), "category").alias("comment"))),
             ("duplicate_tag_plan", lambda pages: dedup.tag_duplicates(cat.image, cat.wiki_page, pages, history)))
    for _, plan in plans:
        pages = texts.read()
        edits = plan(pages).join(pages.where("text IS NOT NULL").select("page_id"), "page_id", "left_semi")
        texts = texts.apply(edits, history, RUN_TIME, CURATION_USER)
    names = F.array(*(F.lit(name) for name, _ in plans))
    edited = (texts.revisions().groupBy(F.col("rev_page").alias("page_id")).agg(F.array_sort(F.collect_set("version")).alias("versions"))
              .select("page_id", F.transform("versions", lambda v: F.get(names, v - 1)).alias("plans")))
    before = cat.page_text.select("page_id", F.col("text").alias("_before"))
    return (texts.read().join(edited, "page_id").join(before, "page_id").where("text <> _before")
            .select("page_id", F.col("text").alias("new_text"), "plans"))


def pair_variants(spark: SparkSession, base: str) -> DataFrame:
    return curate.pair_variants(Catalog(spark, base).wiki_page)


def sync_variant_categories(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return _additions(cat, cat.page_text)


def _additions(cat: Catalog, page_text: DataFrame) -> DataFrame:
    pairs = curate.pair_variants(cat.wiki_page)
    return curate.sync_categories(pairs, cat.categorylinks, curate.hidden_categories(cat.wiki_page, page_text))


def _sync_plan(cat: Catalog, page_text: DataFrame) -> DataFrame:
    return curate.category_edit_plan(_additions(cat, page_text), page_text, "Sync JPEG/TIFF categories")


def sync_variant_edit_plan(spark: SparkSession, base: str) -> DataFrame:
    """The category sync as an edit plan whose comment carries the number of categories added."""
    cat = Catalog(spark, base)
    return written_plan(_sync_plan(cat, cat.page_text), "variant-sync")


def deduce_categories(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return curate.deduce_categories(cat.wiki_page, cat.page_text)[0]


def deduce_category_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Sparsely categorised files left alone, with the reason (no italic phrase, empty name)."""
    cat = Catalog(spark, base)
    return curate.deduce_categories(cat.wiki_page, cat.page_text)[1]


def prune_subsumed(spark: SparkSession, base: str) -> DataFrame:
    return curate.prune_subsumed(Catalog(spark, base).categorylinks)


def suggest_categories(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return curate.suggest_categories(cat.photo, cat.wiki_page, cat.page_text)

"""Faults in the category tree: cycles, redirected categories with members, categories without a page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.catalog import NS_CATEGORY

STEPS = 3  # steps along the edges between two written tables


class Rounds:
    """Tables of an iteration in the shared work folder: each cuts the lineage and outlives lost executors."""

    def __init__(self, df: DataFrame, name: str):
        self.spark, self.root, self.made = df.sparkSession, work_path(df.sparkSession, name), 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.made += 1
        path = f"{self.root}/{self.made}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def cycle_members(edges: DataFrame) -> DataFrame:
    """``(node)``: nodes of ``edges (source, target)`` that can be reached from themselves.

    Nodes that nothing leads to, or that lead nowhere, are trimmed away round by round. What is left
    holds all cycles and the ways between them. There each node takes the smallest name that reaches
    it; nodes of that name that lead back to it form one cycle group with it. They are taken out and the
    rest is trimmed again, until no edge is left.
    """
    rounds = Rounds(edges, "cycles")
    edges = rounds.keep(edges.select("source", "target").distinct())
    found = [edges.where("source = target").select(F.col("source").alias("node"))]
    edges = rounds.keep(edges.where("source <> target"))
    size = edges.count()
    while size:
        left = rounds.keep(edges.join(edges.select(F.col("target").alias("source")), "source", "left_semi")
                           .join(edges.select(F.col("source").alias("target")), "target", "left_semi").select("source", "target"))
        edges, before, size = left, size, left.count()
        if size and size == before:
            group = rounds.keep(_groups(edges, rounds))
            found.append(group.join(group.groupBy("name").count().where("count > 1"), "name", "left_semi").select("node"))
            for end in ("source", "target"):
                edges = edges.join(group.select(F.col("node").alias(end)), end, "left_anti")
            edges = rounds.keep(edges.select("source", "target"))
            size = edges.count()
    out = found[0]
    for part in found[1:]:
        out = out.union(part)
    return out.distinct()


def _groups(edges: DataFrame, rounds: Rounds) -> DataFrame:
    """``(node, name)``: each node whose own name is the smallest that reaches it, with all nodes of that name that lead back to it."""
    names = _smallest_before(edges, rounds)
    of = lambda end: names.select(F.col("node").alias(end), F.col("name").alias(f"{end}_name"))
    inner = edges.join(of("source"), "source").join(of("target"), "target").where("source_name = target_name")
    back = _smallest_before(rounds.keep(inner.select(F.col("target").alias("source"), F.col("source").alias("target"))), rounds)
    return (names.join(back.withColumnRenamed("name", "back"), "node", "left").where(F.col("name") == F.coalesce("back", "node"))
            .select("node", "name"))


def _smallest_before(edges: DataFrame, rounds: Rounds) -> DataFrame:
    """``(node, name)``: the smallest node that leads to each node, or the node itself.

    A node also takes what its current name has, so the reach doubles with each round.
    """
    nodes = edges.select(F.col("source").alias("node")).union(edges.select("target")).distinct()
    names = rounds.keep(nodes.withColumn("name", F.col("node")))
    while True:
        spread = names.withColumn("old", F.col("name"))
        for _ in range(STEPS):
            step = spread.join(edges, F.col("node") == F.col("source")).select(F.col("target").alias("node"), "name", F.lit(None).alias("old"))
            jump = spread.join(names.select(F.col("node").alias("name"), F.col("name").alias("next")), "name").select("node", F.col("next").alias("name"), F.lit(None).alias("old"))
            spread = spread.union(step).union(jump).groupBy("node").agg(F.min("name").alias("name"), F.max("old").alias("old"))
        both = rounds.keep(spread)
        names = both.select("node", "name")
        if both.where("name <> old").isEmpty():
            return names


def category_tree_issues(wiki_page: DataFrame, page_text: DataFrame, categorylinks: DataFrame, new_page: DataFrame) -> DataFrame:
    """``(issue, category, page_id)``: ``cycle`` with the category's own page, ``redirect`` and ``no_page`` with each member page."""
    pages = wiki_page.select("page_id", "page_namespace", "page_title").union(new_page.select("page_id", "page_namespace", "page_title"))
    members = (categorylinks.select(F.col("cl_from").alias("page_id"), F.col("cl_to").alias("category"))
               .union(new_page.select("page_id", F.explode("categories"))).where("category IS NOT NULL")
               .join(pages.select("page_id"), "page_id", "left_semi").distinct())
    own = pages.where(F.col("page_namespace") == NS_CATEGORY).select("page_id", F.col("page_title").alias("category"))
    parents = members.withColumnRenamed("category", "target").join(own.withColumnRenamed("category", "source"), "page_id").select("source", "target")
    cycles = own.join(cycle_members(parents).withColumnRenamed("node", "category"), "category", "left_semi")
    away = F.col("redirect_to").isNotNull() | F.coalesce(F.col("text").rlike(r"\{\{[Cc]ategory redirect\|"), F.lit(False))
    moved = page_text.where(away).select("page_id").union(new_page.where(away).select("page_id"))
    redirected = own.join(moved, "page_id", "left_semi").select("category")
    parts = {"cycle": cycles, "redirect": members.join(redirected, "category", "left_semi"), "no_page": members.join(own, "category", "left_anti")}
    named = [part.select(F.lit(issue).alias("issue"), "category", "page_id") for issue, part in parts.items()]
    return named[0].union(named[1]).union(named[2])

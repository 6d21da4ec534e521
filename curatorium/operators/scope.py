"""Report scope: each request's category tree, and the pages inside it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.catalog import NS_CATEGORY

MAX_DEPTH = 6
DEFAULT_RECURSIVE_DEPTH = 2


def requested_depth(recursion: Column, max_depth: int = MAX_DEPTH,
                    default_recursive: int = DEFAULT_RECURSIVE_DEPTH) -> Column:
    """Depth from request text: none or empty is 0, ``recursive`` is 2, ``recursive N`` is min(N, 6)."""
    text = F.lower(F.trim(recursion))
    number = F.regexp_extract(text, r"^recursive\s+(\d+)$", 1)
    return (F.when(text.isNull() | (text == ""), F.lit(0))
            .when(text == "recursive", F.lit(default_recursive))
            .when(number != "", F.least(F.coalesce(number.try_cast("long"), F.lit(max_depth)), F.lit(max_depth)).cast("int"))
            .otherwise(F.lit(0)))


def category_edges(wiki_page: DataFrame, categorylinks: DataFrame) -> DataFrame:
    """Parent-to-child edges: a category page that is itself in category ``parent``."""
    cats = (wiki_page.where(F.col("page_namespace") == NS_CATEGORY)
            .select(F.col("page_id").alias("_child_id"), F.col("page_title").alias("child")))
    return (categorylinks.select(F.col("cl_from").alias("_child_id"), F.col("cl_to").alias("parent"))
            .join(cats, "_child_id").select("parent", "child"))


def expand_project_scope(projects: DataFrame, wiki_page: DataFrame, categorylinks: DataFrame,
                         max_depth: int = MAX_DEPTH, work: str | None = None) -> DataFrame:
    """``(project, category, depth)``: each seed and every category within its requested depth.

    A breadth-first walk. Each round joins only the categories first reached in the previous
    round (the frontier) to the edge table and removes those already visited, so a cycle or
    diamond never re-expands a category and depth is the fewest steps by construction.

    Each round is written as a table under ``work`` (by default a fresh folder in the shared
    checkpoint location), partitioned by ``depth``, and read back. That cuts the lineage, so
    every round plans as one join over small scans, a lost executor re-reads finished rounds
    instead of recomputing them, and the walk stops as soon as a round reaches nothing new.
    The result is one scan of the written rounds.
    """
    spark = projects.sparkSession
    root = (work or work_path(spark, "category-walk")).rstrip("/")
    edges_path, levels_path = f"{root}/edges", f"{root}/levels"
    category_edges(wiki_page, categorylinks).write.parquet(edges_path)
    edges = spark.read.parquet(edges_path)
    requests = projects.select("project", "category", requested_depth(F.col("recursion"), max_depth).alias("_max"))
    requests.write.parquet(f"{levels_path}/depth=0")
    for step in range(1, max_depth + 1):
        visited = spark.read.parquet(levels_path)
        frontier = visited.where(F.col("depth") == step - 1)
        reached = (frontier.where(F.col("_max") >= step)
                   .join(edges, F.col("category") == F.col("parent"))
                   .select("project", F.col("child").alias("category"), "_max")
                   .dropDuplicates(["project", "category"])
                   .join(visited.select("project", "category"), ["project", "category"], "left_anti"))
        target = f"{levels_path}/depth={step}"
        reached.write.parquet(target)
        if spark.read.parquet(target).isEmpty():
            break
    return spark.read.parquet(levels_path).select("project", "category", F.col("depth").cast("int").alias("depth"))


def scope_members(scope: DataFrame, wiki_page: DataFrame, categorylinks: DataFrame) -> DataFrame:
    """``(project, page_id, page_namespace, page_title, n_scope)`` for pages in any scope category.

    Memberships are unique per (page, category) and scope rows per (project, category), so a
    plain count is the number of distinct scope categories holding the page.
    """
    hits = (categorylinks.select("cl_from", "cl_to")
            .join(scope.select("project", F.col("category").alias("cl_to")), "cl_to")
            .groupBy("project", "cl_from").agg(F.count(F.lit(1)).alias("n_scope")))
    pages = wiki_page.select(F.col("page_id").alias("cl_from"), "page_id", "page_namespace", "page_title")
    return hits.join(pages, "cl_from").select("project", "page_id", "page_namespace", "page_title", "n_scope")

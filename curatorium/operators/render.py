"""Wiki-text rendering of description pages and reports, as column expressions.

A page is built from fragments with ``concat_ws``; an optional fragment is a ``when`` that is
null when its field is missing, and ``concat_ws`` skips nulls, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions import col
from . import ingest


def drop_subsumed(categories) -> Column:
    """Keep the categories that do not occur literally inside a longer category of the same list."""
    return F.filter(col(categories), lambda c: ~F.exists(
        col(categories), lambda d: (F.length(d) > F.length(c)) & (F.instr(d, c) > 0)))


def category_lines(categories) -> Column:
    """``[[Category:X]]`` lines, one per element, or null for an empty or null list."""
    lines = F.array_join(F.transform(col(categories), lambda c: F.concat(F.lit("[[Category:"), c, F.lit("]]"))), "\n")
    return F.when(F.size(col(categories)) > 0, lines)


def known_coordinate(c) -> Column:
    return F.when(col(c).isNotNull() & (F.trim(col(c)) != "") & (col(c) != "0"), col(c))


def photo_description(categories: str = "categories") -> Column:
    """Description page of a photo: information block, optional location, licence, categories.

    The posted date is shown only when the taken text does not already contain it.
    """
    desc = ingest.clean_markup(ingest.first_present_description(F.col("description"), F.col("sets")))
    taken = ingest.taken_text(F.col("taken"))
    posted = F.date_format(ingest.posted_date(F.col("posted")), "yyyy-MM-dd")
    posted_field = F.when(taken.isNull() | ~F.coalesce(taken, F.lit("")).contains(posted),
                          F.concat(F.lit("{{Information field|name=Posted|value="), posted, F.lit("}}")))
    author_name = F.coalesce(F.col("owner.realname"), F.col("owner.username"))
    author = F.concat(author_name, F.lit(" ("), F.col("owner.nsid"), F.lit(")"))
    lat, lon = known_coordinate("latitude"), known_coordinate("longitude")
    location = F.when(lat.isNotNull() & lon.isNotNull(),
                      F.concat(F.lit("{{Location dec|"), lat, F.lit("|"), lon, F.lit("}}")))
    info = F.concat_ws("\n",
                       F.lit("== {{int:filedesc}} ==\n{{Information"),
                       F.concat(F.lit("|description="), desc),
                       F.concat(F.lit("|date="), F.coalesce(taken, F.lit(""))),
                       F.concat(F.lit("|source="), F.col("url")),
                       F.concat(F.lit("|author="), author),
                       F.concat(F.lit("|other_fields="), F.coalesce(posted_field, F.lit(""))),
                       F.lit("}}"))
    cats = F.coalesce(F.col(categories), F.array().cast("array<string>"))
    return F.concat_ws("\n", info, location, F.lit("\n== {{int:license-header}} =="), F.col("template"),
                       category_lines(drop_subsumed(cats)))


def grouped(n) -> Column:
    """A whole number with thousands separators, e.g. 1,234."""
    return F.format_number(col(n), 0)


def assemble(lines: DataFrame, keys: list[str], header: Column | None = None, footer: str | None = None,
             sep: str = "\n") -> DataFrame:
    """``(*keys, text, n_rows)``: the ``line`` column of each group joined in ``order`` order.

    Report inputs are already cut to their top k rows, so every group is small.
    """
    agg = (lines.groupBy(*keys)
           .agg(F.sort_array(F.collect_list(F.struct("order", "line"))).alias("_l"), F.count(F.lit(1)).alias("n_rows")))
    body = F.array_join(F.transform("_l", lambda x: x["line"]), sep)
    parts = [c for c in (header, body, F.lit(footer) if footer is not None else None) if c is not None]
    return agg.select(*keys, F.concat_ws(sep, *parts).alias("text"), "n_rows")


def gallery_line(title, caption) -> Column:
    return F.concat(F.lit("File:"), col(title), F.lit("|"), caption)


def category_names(text) -> Column:
    """Category names linked in a wiki text, in either spelling, as underscored titles."""
    names = F.regexp_extract_all(F.coalesce(col(text), F.lit("")), F.lit(r"\[\[Category:([^\]|]+)"), 1)
    return F.array_distinct(F.transform(names, lambda c: F.replace(F.trim(c), F.lit(" "), F.lit("_"))))


def carry_over_categories(new_text, old_text) -> Column:
    """New text plus the old text's categories it lacks, compared by whole name."""
    missing = F.array_except(category_names(old_text), category_names(new_text))
    return F.when(F.size(missing) > 0, F.concat_ws("\n", col(new_text), category_lines(missing))) \
        .otherwise(col(new_text))

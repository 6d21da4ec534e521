"""Column expressions shared by the operators. All are JVM built-ins, so they stay in codegen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SIGN_BIT = -(2 ** 63)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_hex(c) -> Column:
    """A 64-bit hash as 16 lower-case hex digits of its unsigned form."""
    return F.lower(F.lpad(F.hex(col(c)), 16, "0"))


def unsigned_order(c) -> Column:
    """A signed long whose ordering equals the unsigned ordering of ``c``."""
    return col(c).bitwiseXOR(F.lit(SIGN_BIT).cast("long"))


def hamming(a, b) -> Column:
    """Number of differing bits between two 64-bit hashes."""
    return F.bit_count(col(a).bitwiseXOR(col(b))).cast("int")


def underscored(c) -> Column:
    """Catalog spelling of a title: spaces become underscores."""
    return F.replace(col(c), F.lit(" "), F.lit("_"))


def spaced(c) -> Column:
    """Display spelling of a title: underscores become spaces."""
    return F.replace(col(c), F.lit("_"), F.lit(" "))


def extension(c) -> Column:
    """Text after the last '.', or '' when there is none."""
    return F.regexp_extract(col(c), r"\.([^.]*)$", 1)


def first_non_blank(*cols) -> Column:
    """First argument that is neither null nor empty after trimming."""
    return F.coalesce(*[F.when(F.trim(col(c)) != "", col(c)) for c in cols])


def top_k_per(df: DataFrame, group: list[str], order: list[Column], k: int,
              rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order; callers break ties).

    Catalyst turns the filtered ``row_number`` into a ``WindowGroupLimit`` that keeps only k
    rows per group on the map side, so a large group never reaches one task whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def concat_nullsafe(*cols) -> Column:
    """Concatenation that treats null parts as empty strings."""
    return F.concat(*[F.coalesce(col(c), F.lit("")) for c in cols])

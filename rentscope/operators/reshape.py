"""Small reshaping operators shared by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per key when rows sharing the key are copies.

    Cheaper than a whole-row ``distinct``: the shuffle hashes only the key and
    the partial aggregation collapses copies before they leave the map side,
    so even a very large group of copies costs one row per map task.
    """
    return df.dropDuplicates(list(key))


def long_format(
    df: DataFrame,
    keep: Sequence[str],
    items: Sequence[tuple[str, Column]],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Turn a set of named expressions into (name, value) rows per input row.

    ``items`` are (name, expression) pairs of one common type. The result
    keeps the ``keep`` columns and one row per item. Built as an inline of an
    array of structs, which stays inside whole-stage code generation.
    """
    structs = F.array(*[F.struct(F.lit(n).alias(name_col), e.alias(value_col)) for n, e in items])
    return df.select(*keep, F.inline(structs))


def unpivot_row(df: DataFrame, columns: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    """Unpivot a one-row (or few-row) result into (name, value) rows."""
    return df.unpivot([], list(columns), name_col, value_col)


def fill_missing_with_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls of numeric columns with their median and add a ``<col>_na`` flag per column.

    The medians come from one aggregation, read as a scalar subquery.
    """
    cols = list(columns)
    medians = df.select(F.struct(*[F.median(c).alias(c) for c in cols])).scalar()
    j = df.withColumns({f"{c}_na": F.col(c).isNull() for c in cols})
    return j.withColumns({c: F.coalesce(F.col(c), medians[c]) for c in cols})


def first_rows(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The first ``n`` rows by a declared order (a top-k, never a full sort)."""
    return df.orderBy(*order).limit(n)

"""Small helpers for building column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_pushdown_barrier(df: DataFrame, col_name: str) -> DataFrame:
    """Block predicate pushdown on an expensive derived column so it is evaluated only once.

    Catalyst pushes a filter below the projection it depends on by duplicating the expression. It
    cannot do so through a generator, so explode a single-element array, leaving the rows unchanged.
    """
    return df.withColumn(col_name, F.expr(f"explode(array({col_name}))"))


def ascending(*col_names: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions for tie-breaking."""
    return [F.asc_nulls_last(name) for name in col_names]


def aggregate_columns(agg_func: str, *col_names: str) -> list[Column]:
    """Apply an aggregate function to each column, preserving the column names."""
    return sql_to_columns(*(f"{agg_func}({name}) AS {name}" for name in col_names))


def sql_to_columns(*exprs: str) -> list[Column]:
    """Convert SQL expressions to columns for ``agg``, which has no ``selectExpr`` equivalent."""
    return [F.expr(expr) for expr in exprs]


def element_of(values: Iterable[float], index_col: str) -> Column:
    """Return the element of ``values`` at the zero-based ``index_col``, as an integer."""
    return F.expr(f"get(array({', '.join(str(int(n)) for n in values)}), {index_col})")

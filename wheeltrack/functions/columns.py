"""General-purpose helpers for building column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, isnull


def column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def once(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not re-evaluate it.

    Predicate pushdown inlines an ordinary expression into every filter that references it.
    A generator acts as a pushdown barrier and leaves the value unchanged.
    """
    return explode(array(expr))


def nulls_last(*names: str) -> list[Column]:
    """Return struct fields that sort by these columns with nulls last.

    By default, struct ordering puts nulls first.
    """
    return [
        field
        for name in names
        for field in (isnull(name).alias(f"no_{name}"), col(name))
    ]


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any in `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate

"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def evaluate_once(**columns: Column) -> Column:
    """Select several named columns so that each is computed once per row.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, so a
    filter on a parsed field would reparse the row for every reference to that field. Wrapping the
    columns in a single-row generator blocks predicate pushdown on them.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )

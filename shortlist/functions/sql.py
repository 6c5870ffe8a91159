"""Shorthands for writing columns as SQL."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """One column per SQL expression: what `selectExpr` does, for `agg`."""
    return [F.expr(expression) for expression in expressions]


def array_of(constants: Iterable[str | int]) -> str:
    """SQL for an array of constants from the library's own code."""
    return f"array({', '.join(map(repr, constants))})"


def epoch_micros(timestamp: str) -> str:
    """SQL for the microseconds from 1970 to a timestamp without a zone, whatever the session's zone is."""
    return f"(({timestamp} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL 1 MICROSECOND)"

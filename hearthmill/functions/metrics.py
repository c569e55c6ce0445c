"""Aggregate expressions for evaluating predictions, and helpers for comparing the metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def share(condition: Column | str) -> Column:
    """Return the fraction of rows where the condition is true, ignoring rows where it is null."""
    return F.avg(
        (F.expr(condition) if isinstance(condition, str) else condition).cast("double")
    )


def mean_absolute_error(error: Column) -> Column:
    return F.avg(F.abs(error))


def root_mean_squared_error(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def r_squared(error: Column, actual: Column) -> Column:
    """Return the fraction of variance explained, or null if all actual values are equal."""
    return F.when(
        F.max(actual) > F.min(actual),
        1 - F.try_divide(F.avg(error * error), F.var_pop(actual)),
    )


def error_metrics(predicted: Column, actual: Column) -> list[Column]:
    """Return the `mae`, `rmse` and `r2` aggregate expressions."""
    error = predicted - actual
    return [
        mean_absolute_error(error).alias("mae"),
        root_mean_squared_error(error).alias("rmse"),
        r_squared(error, actual).alias("r2"),
    ]


def round_for_ordering(value: Column | str) -> Column:
    """Return a rounded sort key, so that values differing only by floating-point summation order tie."""
    return F.rint((F.col(value) if isinstance(value, str) else value) * 1e9)

"""Predicates and arithmetic with explicit handling of nulls, NaN and negative numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    floor,
    isnan,
    least,
    lit,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_floating(field: StructField) -> bool:
    """True if the field has a floating-point type, which can hold NaN and infinities."""
    return isinstance(field.dataType, (DoubleType, FloatType))


def any_missing(*fields: StructField) -> Column:
    """True if any of the columns is null or NaN. Strings count as missing only when null."""
    conditions = [f"{quoted(field.name)} IS NULL" for field in fields]
    conditions += [
        f"isnan({quoted(field.name)})" for field in fields if is_floating(field)
    ]
    return expr(" OR ".join(conditions))


def all_finite(*column_names: str) -> Column:
    """True if none of the columns is null, NaN or infinite. Never null, so it is safe to negate."""
    conditions = (
        f"{name} IS NOT NULL AND abs(double({name})) < double('inf')"
        for name in map(quoted, column_names)
    )
    return expr(" AND ".join(conditions))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division by a positive divisor, rounding towards negative infinity."""
    return call_function("div", value.cast("bigint"), lit(divisor)) - (
        value % divisor < 0
    ).cast("bigint")


def unit_interval_bin(value: Column, num_bins: int) -> Column:
    """Return the value's index among `num_bins` equal-width bins over [0, 1] inclusive, or null if out of range."""
    return when(
        value.between(0, 1),
        least(floor(value * num_bins), lit(num_bins - 1)).cast("int"),
    )


def sum_where(condition: Column, value: Column) -> Column:
    """Sum `value` over rows matching `condition`, ignoring nulls and NaN. Return 0 if there is nothing to sum."""
    return coalesce(F.sum(when(condition & ~isnan(value), value)), lit(0.0))

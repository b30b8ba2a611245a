"""Exact quantiles without a global sort."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode, when

from txnrisk.functions.constants import constant
from txnrisk.functions.figures import row_count
from txnrisk.operators.running import bucket_bounds, running_totals
from txnrisk.operators.sketches import sample_size_for, sampled_quantiles
from txnrisk.runtime import get_shuffle_partitions

# Maximum relative rank errors that sampling and sketching may add to the initial estimate.
_SAMPLING_ERROR = 3e-3
_SKETCH_ERROR = 3e-4

_Bracket = tuple[float, float]


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    fractions: Sequence[Fraction],
    measures: Sequence[str] = (),
) -> DataFrame:
    """Return the value at ascending rank ceil(f * N) for each column and fraction f.

    Columns must be doubles with no missing values. Each quantile is first bracketed using a sample. A full scan
    then counts rows per value inside the brackets and per range outside them, so less than 1% of the values are
    shuffled per fraction.

    The result has `column_index` and `fraction_index` (both 0-based), `rank`, `value`, `rows_total` (N) and
    `rows_through`, the cumulative row count up to and including the value. `<measure>_through` is the cumulative
    sum of each of `measures` over those rows. An empty input returns no rows.
    """
    counts = _count_within_brackets(
        df, columns, _estimate_brackets(df, columns, fractions), measures
    )
    fraction_pairs = constant(
        [[f.numerator, f.denominator] for f in fractions], "array<array<bigint>>"
    )
    return (
        running_totals(counts, ["column_index"], "value", ["rows", *measures])
        .select("*", posexplode(fraction_pairs).alias("fraction_index", "fraction"))
        .withColumn(
            "rank", expr("(rows_total * fraction[0] + fraction[1] - 1) DIV fraction[1]")
        )
        .filter("rank > rows_through - rows AND rank <= rows_through")
        .selectExpr(
            "column_index",
            "fraction_index",
            "rank",
            "coalesce(value, raise_error('a quantile lies outside its bracket')) AS value",
            "rows_total",
            *[f"{measure}_through" for measure in ("rows", *measures)],
        )
    )


def _estimate_brackets(
    df: DataFrame, columns: Sequence[str], fractions: Sequence[Fraction]
) -> list[list[_Bracket]]:
    """Estimate lower and upper bounds on the quantile for each column and fraction."""
    margin = _SAMPLING_ERROR + 3 * _SKETCH_ERROR
    probabilities = [
        fraction + sign * margin for fraction in fractions for sign in (-1, 1)
    ]
    clipped = [min(1.0, max(0.0, p)) for p in probabilities]
    quantiles = sampled_quantiles(
        df, columns, clipped, sample_size_for(_SAMPLING_ERROR), _SKETCH_ERROR
    )
    # The sample may miss the true min and max, so a bracket that reaches probability 0 or 1 is unbounded on that side.
    estimates = [
        [
            -math.inf if p <= 0 else math.inf if p >= 1 else value
            for p, value in zip(probabilities, values)
        ]
        for values in quantiles
    ]
    return [list(zip(values[::2], values[1::2])) for values in estimates]


def _count_within_brackets(
    df: DataFrame,
    columns: Sequence[str],
    brackets: Sequence[Sequence[_Bracket]],
    measures: Sequence[str],
) -> DataFrame:
    """Count rows and sum measures by column, block and value. Blocks outside the brackets get a single null value."""
    num_slices = math.ceil(get_shuffle_partitions(df) / max(1, sum(map(len, brackets))))
    bounds = [_slice_bounds(col_brackets, num_slices) for col_brackets in brackets]
    value_cols = [f"_value{i}" for i in range(len(columns))]
    block_cols = [f"_block{i}" for i in range(len(columns))]
    points = df.select(
        *measures,
        *[(col(column) + 0.0).alias(name) for column, name in zip(columns, value_cols)],
    )
    points = Bucketizer(
        splitsArray=bounds, inputCols=value_cols, outputCols=block_cols
    ).transform(points)

    bracket_mask = [
        [
            any(start <= high and low <= end for low, high in col_brackets)
            for start, end in _closed(col_bounds)
        ]
        for col_brackets, col_bounds in zip(brackets, bounds)
    ]
    structs_sql = ", ".join(
        f"struct({v} AS value, int({b}) AS block)"
        for v, b in zip(value_cols, block_cols)
    )
    is_bracketed = constant(bracket_mask, "array<array<boolean>>")[col("column_index")][
        col("point.block")
    ]
    return (
        points.selectExpr(
            *measures, f"posexplode(array({structs_sql})) AS (column_index, point)"
        )
        .groupBy(
            "column_index",
            "point.block",
            when(is_bracketed, col("point.value")).alias("value"),
        )
        .agg(
            row_count("rows"), *[F.sum(measure).alias(measure) for measure in measures]
        )
    )


def _slice_bounds(brackets: Sequence[_Bracket], num_slices: int) -> list[float]:
    """Return block bounds that enclose each bracket and split it into `num_slices` ranges for parallelism."""
    inner = [
        low + (high - low) * i / num_slices
        for low, high in brackets
        for i in range(1, num_slices)
    ]
    outer = [
        bound
        for low, high in brackets
        for bound in (low, math.nextafter(high, math.inf))
    ]
    return bucket_bounds([*inner, *outer])


def _closed(bounds: Sequence[float]) -> list[_Bracket]:
    """Convert block bounds to closed intervals. Only the last block includes its upper bound."""
    return [
        (start, end if end == math.inf else math.nextafter(end, -math.inf))
        for start, end in pairwise(bounds)
    ]

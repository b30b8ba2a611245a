"""Time buckets computed from epoch seconds and ledger steps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from txnrisk.functions.numbers import floor_div

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# A ledger step is one hour, and the first step is 1.
STEPS_PER_DAY = 24
STEPS_PER_WEEK = 7 * STEPS_PER_DAY


def epoch_day(epoch_seconds: Column) -> Column:
    """Return the number of days since 1970-01-01 UTC."""
    return floor_div(epoch_seconds, SECONDS_PER_DAY).alias("epoch_day")


def hour_start(epoch_seconds: Column) -> Column:
    """Truncate epoch seconds to the start of the UTC hour."""
    return (floor_div(epoch_seconds, SECONDS_PER_HOUR) * SECONDS_PER_HOUR).alias(
        "hour_start"
    )


def ledger_period(steps_per_period: int) -> Column:
    """Return the one-based index of the period that contains the row's `step`."""
    return (floor_div(col("step").cast("bigint") - 1, steps_per_period) + 1).cast("int")

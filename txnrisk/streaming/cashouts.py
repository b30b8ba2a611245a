"""Detect transfers whose recipient cashes out the same amount shortly afterwards.

Either leg of a pair may arrive arbitrarily late, so legs are never evicted. They are stored in Parquet by time slot
instead of in a state store, so each micro-batch reads only the relevant slots and hot keys can be salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions.numbers import all_finite, floor_div
from txnrisk.functions.periods import SECONDS_PER_HOUR
from txnrisk.operators.skew import prefilter_by_keys, salted_inner_join
from txnrisk.runtime import cached
from txnrisk.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, schema_of, types_of
from txnrisk.sources.events import decode_events
from txnrisk.sources.folder_table import FolderTable
from txnrisk.streaming.runner import MicroBatch, Run, start_stream

CASHOUT_PAIR_SCHEMA = schema_of(
    transfer_message_id=BIGINT,
    cashout_message_id=BIGINT,
    account=STRING,
    amount=DOUBLE,
    seconds_between=BIGINT,
)

_LEG_SCHEMA = schema_of(
    message_id=BIGINT,
    is_transfer=BOOLEAN,
    account=STRING,
    amount=DOUBLE,
    timestamp=BIGINT,
)
_SLOTTED_LEG_SCHEMA = schema_of(**types_of(_LEG_SCHEMA), slot=BIGINT)

# Slots are bucketed modulo this number, so outlier timestamps cannot create an unbounded number of partitions.
_NUM_BUCKETS = 16_384


def extract_payment_legs(messages: DataFrame) -> DataFrame:
    """Extract transfers keyed by recipient and cash-outs by sender, requiring an account, timestamp and finite amount."""
    events = decode_events(
        messages, ["type", "amount", "nameOrig", "nameDest", "timestamp"]
    )
    legs = events.filter("type IN ('TRANSFER', 'CASH_OUT')").withColumns(
        {
            "is_transfer": expr("type = 'TRANSFER'"),
            "account": expr("if(type = 'TRANSFER', nameDest, nameOrig)"),
        }
    )
    return legs.filter(
        all_finite("amount") & expr("account IS NOT NULL AND timestamp IS NOT NULL")
    ).select(_LEG_SCHEMA.names)


def pair_legs(
    left_legs: DataFrame, right_legs: DataFrame, max_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Join each transfer in `left_legs` to the matching cash-outs in `right_legs` that follow within `max_seconds`.

    The join key is account, amount and time slot, so a hot account's legs are compared only if they are close in time.
    """
    join_keys = ["account", "amount", "slot"]
    slot = floor_div(col("timestamp"), max_seconds)
    transfers = left_legs.filter("is_transfer").withColumn(
        "slot", explode(array(slot, slot + 1))
    )
    transfers = transfers.selectExpr(
        *join_keys, "message_id AS transfer_message_id", "timestamp AS transferred"
    )
    cashouts = right_legs.filter("NOT is_transfer").withColumn("slot", slot)
    cashouts = cashouts.selectExpr(
        *join_keys, "message_id AS cashout_message_id", "timestamp AS cashed_out"
    )

    pairs = salted_inner_join(
        transfers, cashouts, join_keys, "transfer_message_id", "cashout_message_id"
    )
    pairs_with_gap = pairs.withColumn(
        "seconds_between", expr("cashed_out - transferred")
    )
    return pairs_with_gap.filter(col("seconds_between").between(0, max_seconds)).select(
        CASHOUT_PAIR_SCHEMA.names
    )


def start_pairing(
    messages: DataFrame,
    pairs: FolderTable,
    legs_path: str,
    run: Run,
    max_seconds: int = SECONDS_PER_HOUR,
) -> StreamingQuery:
    """Start a stream that appends each pair to `pairs` once both legs arrive. It needs exclusive use of `legs_path`."""
    if max_seconds <= 0:
        raise ValueError("the gap between transfer and cash-out must be positive")
    legs_table = FolderTable(
        messages.sparkSession,
        legs_path,
        _SLOTTED_LEG_SCHEMA,
        shelved_by=f"pmod(slot, {_NUM_BUCKETS})",
    )

    def process_batch(batch: MicroBatch) -> None:
        with cached(
            batch.rows.withColumn("slot", floor_div(col("timestamp"), max_seconds))
        ) as new_legs:
            if legs_table.exists():
                stored_legs = legs_table.read(
                    without_batch=batch.name, shelves=_get_counterpart_buckets(new_legs)
                )
                with cached(
                    prefilter_by_keys(stored_legs, new_legs, ["account", "amount"])
                ) as candidate_legs:
                    new_transfer_pairs = pair_legs(
                        new_legs, new_legs.union(candidate_legs), max_seconds
                    )
                    pairs.append(
                        new_transfer_pairs.union(
                            pair_legs(candidate_legs, new_legs, max_seconds)
                        ),
                        batch.name,
                    )
            else:
                pairs.append(pair_legs(new_legs, new_legs, max_seconds), batch.name)
            legs_table.append(new_legs, batch.name)

    return start_stream(extract_payment_legs(messages), process_batch, run)


def _get_counterpart_buckets(legs: DataFrame) -> set[int]:
    """Return the bucket IDs of each leg's slot, plus the next slot for transfers and the previous slot for cash-outs."""
    slots = legs.selectExpr(
        "explode(array(slot, if(is_transfer, slot + 1, slot - 1))) AS slot"
    )
    return {
        bucket_id
        for (bucket_id,) in slots.selectExpr(f"pmod(slot, {_NUM_BUCKETS})")
        .distinct()
        .collect()
    }

"""Messages that cannot be scored, kept with their original bytes and the reason."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, expr, when
from pyspark.sql.types import ArrayType
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions.features import is_scorable
from txnrisk.functions.numbers import all_finite
from txnrisk.schemas import (
    BIGINT,
    MESSAGE_SCHEMA,
    MODEL_INPUTS,
    STRING,
    schema_of,
    types_of,
)
from txnrisk.sources.events import decode_events
from txnrisk.sources.folder_table import FolderTable
from txnrisk.streaming.runner import Run, start_stream

DEAD_LETTER_SCHEMA = schema_of(
    **types_of(MESSAGE_SCHEMA),
    reason=STRING,
    bad_fields=ArrayType(STRING),
    payload_bytes=BIGINT,
)


def dead_letters(events: DataFrame) -> DataFrame:
    """Return the decoded messages that cannot be scored, as `DEAD_LETTER_SCHEMA` rows.

    `reason` is 'empty', 'not_an_object' or 'bad_field'. `bad_fields` is populated only for 'bad_field'.
    """
    invalid_fields = array_compact(
        array(*[when(~all_finite(name), name) for name in MODEL_INPUTS])
    )
    rejected = events.filter(~is_scorable()).withColumns(
        {
            "payload_bytes": expr("bigint(coalesce(length(value), 0))"),
            "offenders": invalid_fields,
        }
    )
    return rejected.selectExpr(
        *MESSAGE_SCHEMA.names,
        "CASE WHEN payload_bytes = 0 THEN 'empty' WHEN is_object THEN 'bad_field' ELSE 'not_an_object' END AS reason",
        "if(is_object, offenders, array()) AS bad_fields",
        "payload_bytes",
    )


def start_quarantine(
    messages: DataFrame, table: FolderTable, run: Run
) -> StreamingQuery:
    """Start a stream that appends dead letters to `table` without running the model."""
    dead_letter_df = dead_letters(decode_events(messages, MODEL_INPUTS))
    return start_stream(
        dead_letter_df, lambda batch: table.append(batch.rows, batch.name), run
    )

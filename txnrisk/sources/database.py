"""JDBC source and sink for the scored transactions table."""

import re
import string
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnotnull, when
from pyspark.sql.types import StructType

from txnrisk.functions.numbers import all_finite, is_floating
from txnrisk.runtime import get_conf_with_prefix
from txnrisk.schemas import SCORED_SCHEMA, STRING

DEFAULT_TABLE = "transactions"

_JDBC_CONF_PREFIX = "spark.txnrisk.jdbc."
_HEX_DIGITS = "0123456789abcdef"
_ID, _TIME = '"transaction_id"', '"timestamp"'

# Derby stores Spark strings as CLOBs, which it cannot sort. A truncating cast raises a warning per row, and chaining
# those takes quadratic time. Truncate with SUBSTR instead, padding first because it fails on shorter strings.
_DERBY_KEY = f"CAST(SUBSTR({_ID} || '{' ' * 16}', 1, 16) AS CHAR(16))"

# Allowlist of ID characters that may be interpolated into SQL, in code point order.
_PLAIN_CHARACTERS = f"-{string.digits}{string.ascii_uppercase}_{string.ascii_lowercase}"


def get_jdbc_properties(spark: SparkSession) -> dict[str, str]:
    """Return the session's `spark.txnrisk.jdbc.<property>` settings, which keep credentials off the command line."""
    return get_conf_with_prefix(spark, _JDBC_CONF_PREFIX)


@dataclass(frozen=True)
class _IdCollation:
    """Dialect-specific SQL for IDs: a possibly approximate sort key and an exact code point lower-bound predicate."""

    key: str
    at_least: Callable[[str], str]


def _derby_lower_bound_predicate(prefix: str) -> str:
    """Build `id >= prefix` using LOCATE, which ignores collation, because Derby has no per-comparison COLLATE."""
    predicate = "1 = 1"
    for position, character in reversed(list(enumerate(prefix, start=1))):
        id_char = f"CAST(SUBSTR({_DERBY_KEY}, {position}, 1) AS CHAR(1))"
        smaller_chars = _PLAIN_CHARACTERS[: _PLAIN_CHARACTERS.index(character)]
        predicate = f"LOCATE({id_char}, ' {smaller_chars}') = 0 AND (LOCATE({id_char}, '{character}') = 0 OR {predicate})"
    return predicate


_ID_COLLATIONS = {
    "derby": _IdCollation(_DERBY_KEY, _derby_lower_bound_predicate),
    "postgresql": _IdCollation(
        f'{_ID} COLLATE "C"', lambda prefix: f"""{_ID} COLLATE "C" >= '{prefix}'"""
    ),
}


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table with no primary key. Every executor must be able to reach `url`.

    `properties`, including `user` and `password`, are passed to Spark's JDBC source. `connections` limits
    the number of concurrent read or write tasks.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str = DEFAULT_TABLE
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: StructType = field(default_factory=lambda: SCORED_SCHEMA)
    connections: int = 8

    def append(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Insert rows, creating the table with nullable columns if it does not exist.

        NaN and infinities are stored as null, since not every database supports them. Writes are not idempotent:
        `batch_name` is not stored, so a batch or task retried after a crash inserts duplicates.
        """
        # Wrapping each column in `when` makes it nullable, so Spark does not create it as NOT NULL.
        nullable_columns = [
            when(
                all_finite(f.name) if is_floating(f) else isnotnull(f.name), col(f.name)
            ).alias(f.name)
            for f in self.schema
        ]
        properties = {
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self.properties,
        }
        df.select(*nullable_columns).write.jdbc(
            self.url, self.name, "append", properties
        )

    def read(self) -> DataFrame:
        """Read the table, pushing numeric filters down to the database.

        The database may compare strings inexactly, so string columns are wrapped to prevent predicate pushdown.
        """
        df = self._fetch(self.name, self._id_ranges())
        return df.select(
            *[
                concat(f.name).alias(f.name) if f.dataType == STRING else f.name
                for f in self.schema
            ]
        )

    def read_leading(self, limit: int, order_by_time: bool = False) -> DataFrame:
        """Read a superset of the top `limit` rows.

        Rows rank by descending ID and timestamp (nulls first), or by descending timestamp (nulls last) if
        `order_by_time` is set. A top-N probe query supplies a lower bound that holds under any collation, and only
        rows ranked at or above it are fetched. Databases other than PostgreSQL and Derby fall back to a full scan.
        """
        collation = _ID_COLLATIONS.get(self.url.split(":")[1])
        if collation is None:
            return self.read()
        order_by = (
            '"time" DESC NULLS LAST'
            if order_by_time
            else '"id" DESC NULLS FIRST, "time" DESC NULLS FIRST'
        )
        probe_query = f'SELECT {collation.key} AS "id", {_TIME} AS "time" FROM {self.name} ORDER BY {order_by}'
        probe_df = self._fetch(
            f"({probe_query} FETCH FIRST {max(1, limit)} ROWS ONLY) probed"
        )
        row_count, time_count, min_id, min_time = probe_df.selectExpr(
            "count(*)", "count(time)", "min(id)", "min(time)"
        ).first()

        if (time_count if order_by_time else row_count) < max(1, limit):
            return self.read()
        if order_by_time:
            predicate = f"{_TIME} >= {min_time}"
        elif min_id is None:
            predicate = f"{_ID} IS NULL AND ({_TIME} IS NULL{f' OR {_TIME} >= {min_time}' if time_count else ''})"
        else:
            predicate = f"{_ID} IS NULL OR {collation.at_least(re.match(f'[{_PLAIN_CHARACTERS}]*', min_id)[0])}"
        return self._fetch(self.name, [predicate]).select(*self.schema.names)

    def _fetch(self, source: str, predicates: list[str] | None = None) -> DataFrame:
        properties = {"fetchsize": "10000", **self.properties}
        return self.spark.read.jdbc(
            self.url, source, predicates=predicates, properties=properties
        )

    def _id_ranges(self) -> list[str]:
        """Build JDBC partition predicates on the ID's first hex digit, which is random while timestamps may be skewed.

        Rows whose ID does not start with a hex digit are partitioned by timestamp. Each row matches exactly one predicate.
        """
        num_partitions = min(self.connections, len(_HEX_DIGITS))
        when_clauses = " ".join(
            f"WHEN {_ID} LIKE '{digit}%' THEN {int(digit, 16) % num_partitions}"
            for digit in _HEX_DIGITS
        )
        partition_expr = f"CASE {when_clauses} ELSE ABS(MOD(COALESCE({_TIME}, 0), {num_partitions})) END"
        return [
            f"{partition_expr} = {partition_id}"
            for partition_id in range(num_partitions)
        ]

"""Tests for folder tables, database tables and overwrite protection."""

import random
import uuid
from contextlib import closing

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, spark_partition_id

from tests.comparison import assert_rows
from tests.rows import INF, NAN, append_parquet_file, create_df, make_scored_row
from txnrisk.runtime import scratch_path, session_settings, write_and_read
from txnrisk.schemas import BIGINT, SCORED_SCHEMA, STRING, schema_of
from txnrisk.sources import files
from txnrisk.sources.database import DatabaseTable
from txnrisk.sources.folder_table import FolderTable, KeyedTable
from txnrisk.sources.tables import open_scored_table

ID_SCHEMA = schema_of(id=BIGINT)
COUNTER_SCHEMA = schema_of(key=STRING, count=BIGINT)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_append_with_same_batch_id_overwrites_batch(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path / "table"), ID_SCHEMA)
    assert ids(table.read()) == []
    table.append(spark.range(2), "first")
    table.append(spark.range(5, 8), "second")
    assert ids(table.read(without_batch="second")) == [0, 1]

    table.append(
        table.read(without_batch="second").selectExpr("id + 5 AS id"), "second"
    )
    assert ids(table.read()) == [0, 1, 5, 6]


def test_plain_parquet_directory_supports_append_and_replace(spark, tmp_path):
    append_parquet_file(tmp_path, [{"id": 1}], ID_SCHEMA)
    table = FolderTable(spark, str(tmp_path), ID_SCHEMA)
    table.append(spark.range(2, 3))
    assert ids(table.read()) == [1, 2]

    table.replace(table.read().selectExpr("id * 10 AS id"))
    table.append(spark.range(3, 4))
    assert ids(table.read()) == [3, 10, 20]


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path), ID_SCHEMA)
    table.append(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().selectExpr("if(id = 2, raise_error('broken'), id + 10) AS id")
        )
    assert ids(table.read()) == [0, 1, 2]

    table.replace(spark.range(1))
    assert ids(table.read()) == [0]


@pytest.mark.parametrize("shelved_by", [None, "id % 2"])
def test_small_batches_are_compacted_and_remain_replayable(spark, tmp_path, shelved_by):
    table = FolderTable(
        spark, str(tmp_path / "odd name é 100%"), ID_SCHEMA, shelved_by, fold_after=3
    )
    for batch_id in [0, 1, 2, 2, 3, 3, 4, 5, 6, 6]:
        assert ids(table.read(without_batch=str(batch_id))) == list(range(batch_id))
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), str(batch_id)
        )
    assert ids(table.read()) == list(range(7)) and len(table.data_files()) <= 3
    if shelved_by:
        assert (
            ids(table.read(shelves={1})) == [1, 3, 5]
            and ids(table.read(shelves=set())) == []
        )


def test_upsert_keeps_latest_row_per_key_across_compaction_and_replay(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTER_SCHEMA, ["key"], fold_every=2)
    for batch_id, key in [(0, "a"), (1, None), (2, "a"), (2, "a"), (3, None), (4, "b")]:
        table.upsert(
            create_df(spark, [{"key": key, "count": batch_id}], COUNTER_SCHEMA),
            batch_id,
        )
    assert_rows(table.read(), [("a", 2), (None, 3), ("b", 4)])
    assert_rows(table.read(before_batch=4), [("a", 2), (None, 3)])


def test_database_table_has_nullable_columns_and_is_append_only(spark):
    table = open_scored_table(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    )
    non_nullable_columns = [
        lit(value).cast(SCORED_SCHEMA[name].dataType).alias(name)
        for name, value in make_scored_row().items()
    ]
    edge_case_rows = [
        make_scored_row(type="é " * 3000, timestamp=-5),
        dict.fromkeys(SCORED_SCHEMA.names),
    ]
    table.append(spark.range(1).select(*non_nullable_columns))
    table.append(
        create_df(
            spark,
            [
                make_scored_row(),
                make_scored_row(amount=NAN, fraud_probability=INF),
                *edge_case_rows,
            ],
            SCORED_SCHEMA,
        )
    )

    expected = [
        make_scored_row(),
        make_scored_row(),
        make_scored_row(amount=None, fraud_probability=None),
        *edge_case_rows,
    ]
    assert_rows(table.read(), [row.values() for row in expected])


@pytest.mark.parametrize(("connections", "tasks"), [(1, 1), (4, 4), (100, 16)])
def test_jdbc_read_partitions_are_balanced_with_identical_timestamps(
    spark, connections, tasks
):
    table = DatabaseTable(
        spark,
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        connections=connections,
    )
    transaction_ids = [f"{number:02x}" for number in range(256)] + [
        None,
        "",
        "A1",
        "zz",
        "%",
    ]
    scored_df = create_df(
        spark,
        [
            make_scored_row(transaction_id=transaction_id)
            for transaction_id in transaction_ids
        ],
        SCORED_SCHEMA,
    )
    table.append(scored_df)

    assert_rows(table.read(), scored_df)
    partition_sizes = [
        row["count"]
        for row in table.read().groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        len(partition_sizes) == tasks
        and max(partition_sizes) - min(partition_sizes) <= 5
    )


def test_jdbc_credentials_come_from_session_config_and_repr_omits_password(spark):
    # The URL and password are dummy test values.
    with session_settings(
        spark,
        {
            "spark.txnrisk.jdbc.user": "analyst",
            "spark.txnrisk.jdbc.password": "made-up",
        },
    ):
        table = open_scored_table(
            spark, "jdbc:postgresql://db.invalid/fraud?password=made-up"
        )
    assert table.properties == {"user": "analyst", "password": "made-up"}
    assert "made-up" not in repr(table)


@pytest.mark.parametrize("newest", [False, True])
def test_snapshot_queries_produce_no_jdbc_warnings(spark, monkeypatch, newest):
    table = DatabaseTable(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    table.append(
        create_df(
            spark,
            [
                make_scored_row(transaction_id=f"{n}" * 36, timestamp=n)
                for n in range(10)
            ],
            SCORED_SCHEMA,
        )
    )
    original_fetch = DatabaseTable._fetch
    statements = []

    def spy_fetch(self, source, conditions=None):
        statements.extend(
            f"SELECT * FROM {source} WHERE {condition}"
            for condition in conditions or ["1 = 1"]
        )
        return original_fetch(self, source, conditions)

    monkeypatch.setattr(DatabaseTable, "_fetch", spy_fetch)
    assert_rows(table.read_leading(3, newest).select("timestamp"), [(7,), (8,), (9,)])

    assert statements
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(table.url)
    ) as connection:
        for statement in statements:
            result_set = connection.createStatement().executeQuery(statement)
            while result_set.next():
                assert result_set.getWarnings() is None


def test_pushes_down_numeric_filters_but_not_string_filters(spark, capsys):
    table = DatabaseTable(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    rows = [
        make_scored_row(prediction=1.0),
        make_scored_row(prediction=1.0, type="PAYMENT "),
        make_scored_row(),
    ]
    table.append(create_df(spark, rows, SCORED_SCHEMA))
    alerts_df = table.read().filter("prediction = 1 AND type = 'PAYMENT'")
    assert_rows(alerts_df, [rows[0].values()])

    alerts_df.explain("formatted")
    (pushed_filters,) = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    ]
    assert (
        "EqualTo(prediction,1.0)" in pushed_filters
        and "EqualTo(type" not in pushed_filters
    )


def test_overwrites_only_previous_output_of_same_kind(spark, tmp_path):
    output_path = str(tmp_path / "output")
    write_and_read(spark.range(5), output_path, "numbers")
    with pytest.raises(PySparkException):
        write_and_read(
            spark.range(1).selectExpr("bigint(raise_error('broken')) AS id"),
            output_path,
            "numbers",
        )
    assert ids(write_and_read(spark.range(1), output_path, "numbers")) == [0]

    notes_path = tmp_path / "notes.txt"
    table = FolderTable(spark, str(tmp_path / "table"), ID_SCHEMA)
    notes_path.write_text("keep")
    table.append(spark.range(2))
    for protected_path in (tmp_path, notes_path, output_path, table.path):
        with pytest.raises(FileExistsError):
            write_and_read(spark.range(1), str(protected_path), "report")
    assert notes_path.read_text() == "keep" and ids(table.read()) == [0, 1]


def test_rejects_overlapping_paths(spark, tmp_path):
    files.require_disjoint_paths(
        spark, f"{tmp_path}/scored", f"{tmp_path}/scored-by-day"
    )
    for overlapping_path in (
        f"{tmp_path}/scored/",
        f"file:{tmp_path}/scored/day",
        f"{tmp_path}/other/..",
    ):
        with pytest.raises(ValueError, match="overlap"):
            files.require_disjoint_paths(spark, f"{tmp_path}/scored", overlapping_path)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = scratch_path(spark, "x")
    second_path = scratch_path(spark, "x")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )

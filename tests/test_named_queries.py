"""Compare every deterministic named query with its DuckDB reference SQL."""

import pytest

from tests.comparison import assert_matches_sql
from txnrisk.plans.catalog import named_queries, statement_of

QUERIES = {
    name: query for name, query in named_queries().items() if statement_of(query)
}

# These queries fit on labelled rows and raise an error if there are none.
QUERIES_REQUIRING_LABELS = {"expected_fraud_losses"}

# Physical operators that compare all pairs of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.usefixtures("explained_writes")
@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_sample_tables_without_unscalable_operators(
    spark, sample_dir, name, capsys
):
    result_df = QUERIES[name](spark, sample_dir)
    assert_matches_sql(result_df, statement_of(QUERIES[name]), sample_dir)

    result_df.explain()
    plans = capsys.readouterr().out
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plans]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_cases(spark, odd_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_dir), statement_of(QUERIES[name]), odd_dir
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_REQUIRING_LABELS]
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_dir), statement_of(QUERIES[name]), empty_dir
    )


@pytest.mark.parametrize("name", sorted(QUERIES_REQUIRING_LABELS))
def test_queries_requiring_labels_raise_on_empty_tables(spark, empty_dir, name):
    with pytest.raises(ValueError, match="empty"):
        QUERIES[name](spark, empty_dir)

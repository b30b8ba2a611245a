"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from txnrisk.plans.catalog import named_queries


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(name: str, after_running: bool = False) -> str:
        result_df = named_queries()[name](spark, odd_dir)
        if after_running:
            result_df.collect()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str) -> list[str]:
    """Return the operator names in a formatted plan, from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "scored_projection",
        "score_with_model_in_force",
        "alert_reasons",
        "feature_vectors",
        "undersample_majority",
    ],
)
def test_scoring_encoding_and_sampling_scan_once_without_shuffles_or_python_udfs(
    plan_of, name
):
    operators = steps(plan_of(name))
    assert operators.count("Scan") == 1 and not [
        operator for operator in operators if re.search("Exchange|Python", operator)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "clean_transactions",
        "duplicate_label_conflicts",
        "delivery_reconciliation",
        "daily_review_queue",
        "hourly_fraud_trend",
        "pass_through_accounts",
    ],
)
def test_map_side_reduction_precedes_every_shuffle(plan_of, name):
    operators = steps(plan_of(name))
    pre_shuffle_operators = {
        operators[i - 1]
        for i, operator in enumerate(operators)
        if operator == "Exchange"
    }
    assert pre_shuffle_operators and pre_shuffle_operators <= {
        "HashAggregate",
        "SortAggregate",
        "WindowGroupLimit",
    }


@pytest.mark.parametrize("name", ["report_snapshot", "latest_alerts"])
def test_top_n_queries_avoid_global_sort(plan_of, name):
    operators = steps(plan_of(name))
    assert "TakeOrderedAndProject" in operators and "Exchange" not in operators


@pytest.mark.parametrize("name", ["model_ranking_quality", "scoring_outages"])
def test_running_total_passes_share_one_shuffle(plan_of, name):
    operators = steps(plan_of(name, after_running=True))
    assert "ReusedExchange" in operators
    assert not re.search(
        "(ShuffleQueryStage|AQEShuffleRead) Exchange", " ".join(operators)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("fraud_by_type")
    assert (
        "EqualTo(prediction,1.0)" in plan
        and "ReadSchema: struct<type:string,prediction:double>" in plan
    )


def test_filters_on_decoded_fields_do_not_reparse_payload(plan_of):
    # One from_json call parses every payload; the other handles only potentially malformed ones.
    assert plan_of("scored_projection").count("from_json(") == 2

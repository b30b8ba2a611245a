"""Find the labelled payments most similar to each alert, for analyst review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, struct

from txnrisk.functions.features import balance_errors, is_scorable
from txnrisk.functions.figures import is_alert
from txnrisk.model.logistic import LogisticModel
from txnrisk.model.scoring import score
from txnrisk.operators.neighbours import nearest_neighbours
from txnrisk.schemas import FEATURES, LABEL_COLUMN

DEFAULT_PRECEDENT_COUNT = 5


def find_precedents(
    payments: DataFrame,
    labelled: DataFrame,
    model: LogisticModel,
    k: int = DEFAULT_PRECEDENT_COUNT,
) -> DataFrame:
    """Find up to `k` approximate nearest neighbours of each predicted fraud among labelled payments of the same type.

    Neighbours are ranked by Euclidean distance over the numeric features, standardised using the labelled payments.
    Constant features are excluded. Both inputs must have a unique `row_id`.
    """
    reference_df = labelled.filter(is_scorable()).withColumns(balance_errors())
    stat_exprs = [
        struct(avg(name), F.stddev(name), F.min(name) < F.max(name))
        for name in FEATURES
    ]
    stats = reference_df.agg(*stat_exprs).first()
    z_scores = [
        (col(name) - mean) / stddev
        for name, (mean, stddev, varies) in zip(FEATURES, stats)
        if varies
    ]

    def to_points(df: DataFrame, label_sql: str) -> DataFrame:
        point = array(*z_scores).cast("array<double>").alias("point")
        point_id = expr(f"struct(row_id, int({label_sql}) AS label) AS id")
        return df.filter("type IS NOT NULL").select(
            point_id, col("type").alias("group"), point
        )

    alerts = to_points(score(payments, model).filter(is_alert()), label_sql="NULL")
    neighbours = nearest_neighbours(
        alerts, to_points(reference_df, LABEL_COLUMN), len(z_scores), k
    )
    precedent_columns = [
        "neighbour.row_id AS precedent_row_id",
        "neighbour.label AS precedent_label",
    ]
    return neighbours.selectExpr(
        "id.row_id", "position", *precedent_columns, "distance"
    )

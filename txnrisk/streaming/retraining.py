"""Retrain as labelled CSV deliveries arrive, and publish each model that outperforms the current one.

A scorer that reloads its model before every micro-batch picks up the new version without a restart.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, when
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions.constants import create_literal_df
from txnrisk.functions.features import is_labelled
from txnrisk.ledger.balancing import TRAINING_FRAUD_SHARE
from txnrisk.ledger.cleaning import new_payments
from txnrisk.model.joint_fit import Fit, count_labels_by_part, fit_jointly
from txnrisk.model.logistic import LogisticModel
from txnrisk.model.scoring import score_with_all_models
from txnrisk.model.store import add_model_version, load_model, save_model
from txnrisk.model.training import LabelCounts, Recipe, log_loss
from txnrisk.operators.sampling import split_train_test
from txnrisk.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    LEDGER_SCHEMA,
    PAYMENT_KEY,
    schema_of,
)
from txnrisk.sources import files
from txnrisk.sources.csv_lines import (
    LandedDelivery,
    land_lines_with_headers,
    land_lines,
    assign_line_ids,
    with_file_metadata,
)
from txnrisk.sources.folder_table import FolderTable
from txnrisk.streaming.runner import MicroBatch, Run, start_stream

log = logging.getLogger(__name__)

# Fraud is rare in deliveries, so classes are weighted to the usual training ratio. Ample data needs little regularization.
RETRAINING_CONFIG = Recipe(strength=0.01, fraud_share=TRAINING_FRAUD_SHARE)

_TRAINING, _HELD_OUT = range(2)

DECISION_SCHEMA = schema_of(
    batch_id=BIGINT,
    new_payments=BIGINT,
    held_out_rows=BIGINT,
    incumbent_log_loss=DOUBLE,
    candidate_log_loss=DOUBLE,
    promoted=BOOLEAN,
    model_id=BIGINT,
)


@dataclass(frozen=True)
class Retrainer:
    """Trains on `base_payments` plus all deliveries so far, and adds better models to the table at `model_path`.

    A fifth of the payments is held out by a hash of the payment key, so no version ever trains on them. A
    candidate is promoted if it reduces the current model's held-out log loss by more than the fraction `min_gain`.
    Deliveries, their quarantined lines and the promotion decisions are stored under `workspace`.
    """

    base_payments: DataFrame
    model_path: str
    workspace: str
    recipe: Recipe = RETRAINING_CONFIG
    min_gain: float = 0.001

    @property
    def decisions(self) -> FolderTable:
        """The decision log: one `DECISION_SCHEMA` row per micro-batch. `model_id` is the model active after that batch."""
        return FolderTable(
            self.base_payments.sparkSession,
            f"{self.workspace}/decisions",
            DECISION_SCHEMA,
        )

    def start(self, lines_df: DataFrame, run: Run) -> StreamingQuery:
        """Start retraining from a stream of CSV lines with the columns `line_id`, `file_name` and `line`."""
        return start_stream(lines_df, partial(self._handle, land_lines), run)

    def watch(self, csv_path: str, run: Run) -> StreamingQuery:
        """Start retraining from complete CSV files moved into `csv_path`, regardless of age. Bad files are quarantined."""

        def land_delivery(batch_df: DataFrame, path: str) -> LandedDelivery:
            return land_lines_with_headers(
                assign_line_ids(batch_df), path, quarantine_bad_files=True
            )

        lines_df = with_file_metadata(
            files.create_recursive_stream_reader(self.base_payments.sparkSession).text(
                csv_path
            )
        )
        return start_stream(lines_df, partial(self._handle, land_delivery), run)

    def _handle(
        self,
        land_delivery: Callable[[DataFrame, str], LandedDelivery],
        batch: MicroBatch,
    ) -> None:
        """Process a micro-batch. The decision is persisted before it is applied, so a replay reuses and completes it."""
        spark = self.base_payments.sparkSession
        incumbent = load_model(spark, self.model_path)
        candidate_path = f"{self.workspace}/candidates/{batch.name}"
        if stored_decision := self.decisions.read_batch(batch.name).first():
            decision = stored_decision.asDict()
        else:
            payments_df, new_count = self._take_in(
                land_delivery(batch.rows, f"{self.workspace}/deliveries/{batch.name}"),
                batch.name,
            )
            decision = {
                "batch_id": batch.id,
                "new_payments": new_count,
                "promoted": False,
                "model_id": incumbent.model_id,
            }
            if new_count:
                decision.update(self._challenge(incumbent, payments_df, candidate_path))
            self.decisions.append(
                create_literal_df(spark, [decision], DECISION_SCHEMA), batch.name
            )
        if decision["promoted"] and incumbent.model_id < decision["model_id"]:
            add_model_version(spark, load_model(spark, candidate_path), self.model_path)
        log.info("retraining: %s", decision)

    def _take_in(
        self, delivery: LandedDelivery, batch_name: str
    ) -> tuple[DataFrame, int]:
        """Ingest the delivery's new labelled payments. Return all labelled payments and the number added."""
        payments_table = FolderTable(
            self.base_payments.sparkSession, f"{self.workspace}/payments", LEDGER_SCHEMA
        )
        existing_df = self.base_payments.select(LEDGER_SCHEMA.names).union(
            payments_table.read(without_batch=batch_name)
        )
        new_df = new_payments(
            delivery.records.select("line_id", *LEDGER_SCHEMA.names).filter(
                is_labelled()
            ),
            existing_df,
            "line_id",
        )
        appended_df = payments_table.read_batch(
            payments_table.append(new_df, batch_name)
        )
        return existing_df.union(appended_df).filter(is_labelled()), appended_df.count()

    def _challenge(
        self, incumbent: LogisticModel, payments_df: DataFrame, candidate_path: str
    ) -> dict[str, object]:
        """Fit a candidate and save it if it qualifies for promotion. Return the decision fields to update."""
        payments_df = split_train_test(payments_df, PAYMENT_KEY)
        payments_df = payments_df.withColumn(
            "part", when(col("split") == "train", _TRAINING).otherwise(_HELD_OUT)
        )
        counts_by_part = {
            _TRAINING: LabelCounts(),
            _HELD_OUT: LabelCounts(),
        } | count_labels_by_part(payments_df)
        held_out_df = payments_df.filter(col("part") == _HELD_OUT)
        held_out_counts = counts_by_part[_HELD_OUT]
        if not all(counts.has_both_labels for counts in counts_by_part.values()):
            return {"held_out_rows": held_out_counts.rows}

        (fitted_model,) = fit_jointly(
            payments_df,
            counts_by_part,
            [Fit(self.recipe, [_TRAINING], start=incumbent)],
        )
        candidate = replace(fitted_model, model_id=incumbent.model_id + 1)
        weighted_loss = avg(
            held_out_counts.row_weight(self.recipe.fraud_share) * log_loss()
        )
        losses = dict(
            score_with_all_models(held_out_df, [incumbent, candidate])
            .groupBy("model_id")
            .agg(weighted_loss)
            .collect()
        )
        promoted = losses[candidate.model_id] < losses[incumbent.model_id] * (
            1 - self.min_gain
        )
        if promoted:
            save_model(payments_df.sparkSession, candidate, candidate_path)
        return {
            "held_out_rows": held_out_counts.rows,
            "incumbent_log_loss": losses[incumbent.model_id],
            "candidate_log_loss": losses[candidate.model_id],
            "promoted": promoted,
            "model_id": (candidate if promoted else incumbent).model_id,
        }

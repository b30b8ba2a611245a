"""Prepare payment data, train the fraud model, publish and score events, and report on the scores.

A topic is kafka://host:port[/name] or a message folder. A table is a jdbc: address or a folder.
"""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from txnrisk.jobs import upkeep
from txnrisk.jobs.end_to_end import run_all
from txnrisk.jobs.prepare import prepare
from txnrisk.jobs.publish import publish
from txnrisk.jobs.report import export_alerts, report
from txnrisk.jobs.score import score_ledger, start_scoring
from txnrisk.jobs.train import SAVE_FORMATS, train
from txnrisk.jobs.watch import TopicViews
from txnrisk.ledger.balancing import LEGITIMATE_PER_FRAUD
from txnrisk.model.store import load_model
from txnrisk.model.training import DEFAULT_TRAINING_CONFIG, Recipe
from txnrisk.operators.sampling import DEFAULT_SEED
from txnrisk.plans.catalog import named_queries
from txnrisk.reports.dashboard import SNAPSHOT_SIZE
from txnrisk.runtime import materialize, write_and_read
from txnrisk.schemas import SCORED_SCHEMA
from txnrisk.sources import files
from txnrisk.sources.csv_lines import land_files
from txnrisk.sources.database import DEFAULT_TABLE
from txnrisk.sources.folder_table import FolderTable
from txnrisk.sources.tables import (
    FILE_FORMATS,
    Table,
    open_scored_table,
    read_payments,
    read_raw_payments,
)
from txnrisk.sources.topic import STARTING_POSITIONS, Start, open_topic
from txnrisk.streaming.retraining import Retrainer
from txnrisk.streaming.runner import Run

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 60


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. The cluster and all other Spark settings come from `spark-submit`."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("txnrisk").setLevel(logging.INFO)
    session = SparkSession.builder.appName(f"txnrisk {options.command}").config(
        "spark.ui.enabled", options.spark_ui
    )
    options.run(session.getOrCreate(), options)


def _prepare(spark: SparkSession, options: Namespace) -> None:
    """Turn raw CSV files into a cleaned, deduplicated and balanced training set."""
    prepare(
        spark,
        options.input,
        options.output,
        options.landing,
        options.ratio,
        options.seed,
    )


def _train(spark: SparkSession, options: Namespace) -> None:
    """Fit the model on a training set, preview it on held-out rows and save it."""
    recipe = Recipe(options.strength, options.l1_share, options.max_iterations)
    choices = {
        "input_format": options.input_format,
        "seed": options.seed,
        "save_as": options.save_as,
    }
    train(spark, options.input, options.model, recipe=recipe, **choices)


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Publish every row of a ledger as an event without labels."""
    choices = {
        "input_format": options.input_format,
        "key": options.key,
        "landing_path": options.landing,
    }
    publish(spark, options.input, options.topic, **choices)


def _score(spark: SparkSession, options: Namespace) -> None:
    """Score the events of a topic into the scored table as they arrive."""
    start_scoring(
        spark,
        options.topic,
        options.model,
        _open_table_from_options(spark, options),
        _build_run_config(options),
        quarantine_path=options.quarantine,
        start=Start(options.start),
        follow_model=options.follow_model,
        batch_limit=options.batch_limit,
    ).awaitTermination()


def _report(spark: SparkSession, options: Namespace) -> None:
    """Write the dashboard's panels, and show the figures and alerts among them."""
    _show_panels(
        report(
            spark,
            _open_table_from_options(spark, options),
            options.output,
            options.snapshot_size,
            options.newest,
        )
    )


def _run_all(spark: SparkSession, options: Namespace) -> None:
    """Run the five jobs above in order, from raw CSV files to the report, within an empty workspace folder."""
    _show_panels(run_all(spark, options.input, options.workspace).panels)


def _score_ledger(spark: SparkSession, options: Namespace) -> None:
    """Copy a whole ledger to a Parquet folder, with each row's score under the saved model."""
    files.require_disjoint_paths(spark, options.input, options.model, options.output)
    ledger = read_raw_payments(
        spark, options.input, options.input_format, options.landing
    )
    score_ledger(ledger, options.model, options.output, ledger.columns)


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Keep a live view of a topic up to date in a folder, and show its first rows when the stream ends."""
    view = getattr(
        TopicViews(open_topic(spark, options.topic), options.model), options.view
    )(options.folder)
    view.start(
        replace(_build_run_config(options), state_partitions=options.state_partitions)
    ).awaitTermination()
    view.read().show(_MAX_DISPLAY_ROWS, truncate=40)


def _retrain(spark: SparkSession, options: Namespace) -> None:
    """Retrain whenever labelled CSV files arrive in a folder, and add each better model as a new version."""
    base_payments = read_payments(spark, options.training_set, options.input_format)
    retrainer = Retrainer(
        materialize(base_payments, "training"), options.model, options.workspace
    )
    retrainer.watch(options.deliveries, _build_run_config(options)).awaitTermination()


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Add the payments of a CSV delivery that a cleaned ledger folder lacks."""
    files.require_disjoint_paths(spark, options.input, options.ledger, options.landing)
    ledger = FolderTable(spark, options.ledger, upkeep.MERGED_LEDGER_SCHEMA)
    added = upkeep.merge_ledger_batch(
        land_files(spark, options.input, options.landing), ledger
    )
    log.info("added %d payments", added.count())


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Score and append the topic's events that a scored folder lacks."""
    messages = open_topic(spark, options.topic).read()
    model = load_model(spark, options.model)
    log.info(
        "added %d events",
        upkeep.backfill(
            messages, model, FolderTable(spark, options.folder, SCORED_SCHEMA)
        ).count(),
    )


def _rescore(spark: SparkSession, options: Namespace) -> None:
    """Score the topic again and replace its events' rows in a scored folder."""
    messages = open_topic(spark, options.topic).read()
    model = load_model(spark, options.model)
    upkeep.rescore(messages, model, FolderTable(spark, options.folder, SCORED_SCHEMA))


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Copy the scored table to a folder partitioned by day, with one row per transaction."""
    upkeep.compact(spark, _open_table_from_options(spark, options), options.output)


def _export_alerts(spark: SparkSession, options: Namespace) -> None:
    """Export every predicted fraud as header CSV."""
    export_alerts(spark, _open_table_from_options(spark, options), options.output)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a data folder, and show its first rows or store them all."""
    if options.output:
        files.require_disjoint_paths(spark, options.data, options.output)
    result = named_queries()[options.name](spark, options.data)
    if options.output:
        result = write_and_read(result, options.output, options.name)
    result.show(_MAX_DISPLAY_ROWS, truncate=40)


def _open_table_from_options(spark: SparkSession, options: Namespace) -> Table:
    return open_scored_table(spark, options.table, options.table_name)


def _build_run_config(options: Namespace) -> Run:
    return Run(
        options.checkpoint,
        continuous=not options.drain,
        interval_seconds=options.interval,
    )


def _show_panels(panels: DataFrame) -> None:
    shown = panels.filter("panel NOT IN ('series', 'preview')").select(
        "panel", "position", "item", "figure"
    )
    shown.orderBy("panel", "position").show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("txnrisk", description=__doc__)
    parser.add_argument(
        "--spark-ui",
        action="store_true",
        help="serve Spark's web page while the job runs",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, Namespace], None], *locations: str
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:].replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        added.set_defaults(run=run)
        for location in locations:
            added.add_argument(location)
        if "table" in locations:
            added.add_argument(
                "--table-name",
                default=DEFAULT_TABLE,
                help="the table's name in a database",
            )
        return added

    _add_prepare_options(command(_prepare, "input", "output"))
    _add_train_options(command(_train, "input", "model"))
    _add_publish_options(command(_publish, "input", "topic"))
    _add_score_options(command(_score, "topic", "model", "table"))
    _add_report_options(command(_report, "table", "output"))
    command(_run_all, "input", "workspace")
    _add_raw_input_options(command(_score_ledger, "input", "model", "output"))
    _add_watch_options(command(_watch, "topic", "folder"))
    _add_retrain_options(
        command(_retrain, "training_set", "deliveries", "model", "workspace")
    )
    _add_landing_option(command(_merge, "input", "ledger"))
    command(_backfill, "topic", "model", "folder")
    command(_rescore, "topic", "model", "folder")
    command(_compact, "table", "output")
    command(_export_alerts, "table", "output")
    _add_query_options(command(_query))
    return parser


def _add_landing_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--landing",
        required=True,
        help="folder for the typed records and the quarantined lines",
    )


def _add_format_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--input-format", choices=FILE_FORMATS, default="csv")


def _add_raw_input_options(parser: argparse.ArgumentParser) -> None:
    _add_format_option(parser)
    parser.add_argument(
        "--landing",
        help="folder that keeps the typed records and the quarantined lines of CSV input",
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    parser.add_argument(
        "--drain", action="store_true", help="stop once the waiting input is processed"
    )
    parser.add_argument(
        "--interval",
        type=int,
        default=5,
        help="least seconds from one micro-batch to the next",
    )


def _add_function_argument(
    parser: argparse.ArgumentParser, name: str, functions: Mapping[str, Callable]
) -> None:
    """Add an argument that names one of the functions, and list their summaries in the help."""
    summaries = (
        f"{key}: {inspect.getdoc(functions[key]).splitlines()[0]}"
        for key in sorted(functions)
    )
    parser.formatter_class, parser.epilog = (
        argparse.RawDescriptionHelpFormatter,
        "\n".join(summaries),
    )
    parser.add_argument(
        name, choices=sorted(functions), metavar=name, help="one of those listed below"
    )


def _add_prepare_options(parser: argparse.ArgumentParser) -> None:
    _add_landing_option(parser)
    parser.add_argument(
        "--ratio",
        type=float,
        default=LEGITIMATE_PER_FRAUD,
        help="legitimate payments per fraud",
    )
    parser.add_argument("--seed", type=int, default=DEFAULT_SEED)


def _add_train_options(parser: argparse.ArgumentParser) -> None:
    _add_format_option(parser)
    parser.add_argument(
        "--save-as",
        choices=SAVE_FORMATS,
        default="table",
        help="'version' keeps earlier models",
    )
    parser.add_argument(
        "--strength",
        type=float,
        default=DEFAULT_TRAINING_CONFIG.strength,
        help="of the penalty",
    )
    parser.add_argument(
        "--l1-share",
        type=float,
        default=DEFAULT_TRAINING_CONFIG.l1_share,
        help="of the penalty",
    )
    parser.add_argument(
        "--max-iterations", type=int, default=DEFAULT_TRAINING_CONFIG.max_iterations
    )
    parser.add_argument("--seed", type=int, default=DEFAULT_SEED)


def _add_publish_options(parser: argparse.ArgumentParser) -> None:
    _add_raw_input_options(parser)
    parser.add_argument(
        "--key",
        nargs="+",
        default=(),
        help="unique columns, so that retries resend the same ids",
    )


def _add_score_options(parser: argparse.ArgumentParser) -> None:
    _add_stream_options(parser)
    unscorable = parser.add_mutually_exclusive_group(required=True)
    unscorable.add_argument(
        "--quarantine", help="folder for the messages that cannot be scored"
    )
    unscorable.add_argument(
        "--fail-on-unscorable",
        action="store_true",
        help="stop at such a message instead",
    )
    parser.add_argument(
        "--start",
        choices=STARTING_POSITIONS,
        default="latest",
        help="where a new stream begins",
    )
    parser.add_argument(
        "--follow-model",
        action="store_true",
        help="switch to new model versions while running",
    )
    parser.add_argument(
        "--batch-limit",
        type=int,
        help="Kafka messages, or message files, per micro-batch",
    )


def _add_report_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--snapshot-size", type=int, default=SNAPSHOT_SIZE)
    parser.add_argument(
        "--newest",
        action="store_true",
        help="take the newest rows instead of the greatest ids",
    )


def _add_watch_options(parser: argparse.ArgumentParser) -> None:
    methods = inspect.getmembers(TopicViews, inspect.isfunction)
    _add_function_argument(
        parser,
        "view",
        {name: method for name, method in methods if not name.startswith("_")},
    )
    _add_stream_options(parser)
    parser.add_argument("--model", help="needed by the views that score events")
    parser.add_argument(
        "--state-partitions",
        type=int,
        help="tasks that share the view's state, from its first start",
    )


def _add_retrain_options(parser: argparse.ArgumentParser) -> None:
    _add_format_option(parser)
    _add_stream_options(parser)


def _add_query_options(parser: argparse.ArgumentParser) -> None:
    _add_function_argument(parser, "name", named_queries())
    parser.add_argument("data", help="the data folder")
    parser.add_argument("--output", help="Parquet folder for the result")

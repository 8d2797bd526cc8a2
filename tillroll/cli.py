"""Retail analytics on Spark. Master, resources and JDBC settings come from the Spark configuration."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillroll.models.churn import (
    CHURN_BOOSTING,
    FEATURES,
    REQUEST_DEFAULTS,
    REQUEST_RANGES,
)
from tillroll.models.forecast import FORECAST_BOOSTING
from tillroll.operators.cleaning import clean_lines, get_storable_lines
from tillroll.operators.drift import feature_drift
from tillroll.operators.normalize import build_sales_tables
from tillroll.operators.rfm import customer_behaviour
from tillroll.plans import churn
from tillroll.plans.compaction import compact
from tillroll.plans.end_to_end import STAGES, PipelineRun, RunSettings, run_pipeline
from tillroll.plans.loading import load_and_verify, reconcile
from tillroll.plans.outputs import Outputs
from tillroll.plans.sql_script import export_script
from tillroll.schemas import INPUT_TABLES
from tillroll.session import build_session
from tillroll.settings import CHURN_DAYS, HOME_COUNTRY
from tillroll.sources.extracts import ENCODING, RawSource
from tillroll.sources.jdbc import Database
from tillroll.sources.publishing import get_current_version
from tillroll.sources.tables import Tables, read_tables
from tillroll.streaming.customers import ChurnAlerts, CustomerRfm, RequestScorer
from tillroll.streaming.inputs import read_stream
from tillroll.streaming.loading import ExtractMerger, ExtractMonitor, TableLoader
from tillroll.streaming.sales import CountryRevenue, WeeklySales

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

# Stream name -> (job class, arguments to `start`). Table names are sub-folders of the landing folder.
STREAMS = {
    "load": (TableLoader, ["raw_transactions", "--date_pattern"]),
    "merge_extracts": (
        ExtractMerger,
        ["extracts", "stored tables", "--encoding", "--date_pattern"],
    ),
    "extract_funnel": (ExtractMonitor, ["extracts", "--encoding", "--date_pattern"]),
    "weekly_sales": (WeeklySales, ["raw_transactions", "--date_pattern"]),
    "country_revenue": (CountryRevenue, ["invoice_items", "stored tables"]),
    "customer_rfm": (CustomerRfm, ["invoices", "invoice_items"]),
    "churn_alerts": (ChurnAlerts, ["invoices"]),
    "score_requests": (RequestScorer, ["churn_requests", "churn model"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    result = args.command(build_session(), args)
    if result is not None:
        result.show(args.show, truncate=False)


def _run_pipeline(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load an extract and run every stage, skipping those that an earlier attempt finished."""
    return run_pipeline(
        _build_source(args), Outputs(spark, args.output), _build_settings(args)
    )


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge an extract into the output folder's tables and verify them."""
    return load_and_verify(_build_source(args), Outputs(spark, args.output))


def _run_stage(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one stage, replacing its previous output."""
    return STAGES[args.name](_build_run(spark, args))


def _reconcile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reconcile an extract's resent invoices with the stored invoices."""
    return reconcile(
        _build_source(args), _tables(spark, args), Outputs(spark, args.output)
    )


def _measure_drift(spark: SparkSession, args: Arguments) -> DataFrame:
    """Measure customer feature drift between the stored tables and an extract."""
    source = _build_source(args)
    run = _build_run(spark, args)
    extract = build_sales_tables(
        get_storable_lines(clean_lines(source.read(spark), source.date_pattern)),
        source.order,
    )
    feature_dfs = [
        customer_behaviour(tables, run.snapshot) for tables in (run.tables, extract)
    ]
    return run.outputs.report(
        "features", "drift", feature_drift(*feature_dfs, ["recency", *FEATURES])
    )


def _compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compact the batch or streaming tables into fewer files, organised by month."""
    if args.stream:
        return STREAMS[args.stream][0](
            spark, f"{args.output}/streams/{args.stream}"
        ).compact()
    warehouse = Outputs(spark, args.output).warehouse
    return compact(warehouse.tables(), warehouse)


def _run_sql(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run SQL over the four tables and vw_transactions, write every result in full, and preview the last."""
    script = (
        Path(args.script).read_text(encoding="utf-8-sig")
        if args.script
        else args.statement
    )
    folder = Outputs(spark, args.output).report_folder("sql", args.name)
    bind_params = dict(pair.split("=", 1) for pair in args.bind)
    results = export_script(_tables(spark, args), script, folder, bind_params)
    log.info("The whole results are in %s", get_current_version(spark, folder))
    return results[max(results)] if results else None


def _run_what_if(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score one what-if request, or a file of requests, with the saved churn model."""
    default_columns = {name: lit(getattr(args, name)) for name in FEATURES}
    if not args.requests:
        requests_df = spark.range(1, 2).toDF("request_id")
    elif args.format == "csv":
        requests_df = spark.read.csv(args.requests, header=True, enforceSchema=False)
        requests_df = requests_df.withColumn(
            "request_id", col("request_id").cast("bigint")
        )
    else:
        requests_df = spark.read.parquet(args.requests)
    input_columns = {
        name: col(name).try_cast("double")
        for name in FEATURES
        if name in requests_df.columns
    }
    outputs = Outputs(spark, args.output)
    predictions_df = churn.answer_what_if(
        requests_df.withColumns(default_columns | input_columns), outputs
    )
    if invalid_count := outputs.read_report("what_if", "invalid_requests").count():
        log.warning(
            "%d invalid entries are in %s",
            invalid_count,
            outputs.report_folder("what_if", "invalid_requests"),
        )
    return predictions_df


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Write the four tables to the database configured by spark.tillroll.jdbc.*."""
    Database.from_settings(spark).write_tables(
        _tables(spark, args), foreign_keys=args.foreign_keys
    )


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job, resuming from its checkpoint in the output folder."""

    def resolve_input(name: str):
        if name.startswith("--"):
            return getattr(args, name.removeprefix("--"))
        if name == "stored tables":
            return _tables(spark, args)
        if name == "churn model":
            return Outputs(spark, args.output).model_folder(churn.MODEL)
        folder = f"{args.landing}/{name}"
        return (
            read_stream(spark, folder, INPUT_TABLES[name])
            if name in INPUT_TABLES
            else folder
        )

    job_class, input_names = STREAMS[args.name]
    job = job_class(spark, f"{args.output}/streams/{args.name}", args.interval)
    job.start(*map(resolve_input, input_names)).awaitTermination()


def _build_source(args: Arguments) -> RawSource:
    return RawSource(args.input, args.format, args.encoding, args.date_pattern)


def _tables(spark: SparkSession, args: Arguments) -> Tables:
    if args.tables:
        return read_tables(spark, args.tables)
    return Outputs(spark, args.output).warehouse.tables()


def _build_run(spark: SparkSession, args: Arguments) -> PipelineRun:
    return PipelineRun(
        _tables(spark, args), Outputs(spark, args.output), _build_settings(args)
    )


def _build_settings(args: Arguments) -> RunSettings:
    return RunSettings(
        snapshot=args.snapshot,
        years=tuple(args.years),
        churn_days=args.churn_days,
        home_country=args.home_country,
        churn_boosting=replace(CHURN_BOOSTING, trees=args.churn_trees),
        forecast_boosting=replace(FORECAST_BOOSTING, trees=args.forecast_trees),
    )


def _build_parser() -> argparse.ArgumentParser:
    common, extract, parsing, tables, analysis = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    common.add_argument(
        "--output", required=True, help="folder for tables, reports, exports and models"
    )
    common.add_argument(
        "--show",
        type=int,
        default=20,
        help="rows to preview; the result is always written whole",
    )
    extract.add_argument(
        "--input",
        required=True,
        help="a CSV extract, a folder of them, or Parquet raw lines",
    )
    extract.add_argument("--format", choices=["csv", "parquet"], default="csv")
    parsing.add_argument("--encoding", default=ENCODING)
    parsing.add_argument(
        "--date-pattern",
        action="append",
        help="such as 'M/d/yyyy H:mm', in place of 'yyyy-MM-dd HH:mm:ss'; repeat it to accept several",
    )
    tables.add_argument(
        "--tables",
        help="folder of <table>.parquet to use instead of the output's tables",
    )
    analysis.add_argument(
        "--snapshot",
        type=date.fromisoformat,
        help="default: the day after the last invoice",
    )
    analysis.add_argument(
        "--years",
        type=int,
        nargs="+",
        default=[],
        help="to compare; default: all with invoices",
    )
    analysis.add_argument("--churn-days", type=int, default=CHURN_DAYS)
    analysis.add_argument("--home-country", default=HOME_COUNTRY)
    analysis.add_argument("--churn-trees", type=int, default=CHURN_BOOSTING.trees)
    analysis.add_argument("--forecast-trees", type=int, default=FORECAST_BOOSTING.trees)

    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command, *parent_parsers: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, parents=[common, *parent_parsers]
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("run", _run_pipeline, extract, parsing, analysis)
    add_command("load", _load, extract, parsing)
    add_command("reconcile", _reconcile, extract, parsing, tables)
    add_command("drift", _measure_drift, extract, parsing, tables, analysis)
    add_command("stage", _run_stage, tables, analysis).add_argument(
        "name", choices=STAGES
    )
    add_command("compact", _compact).add_argument(
        "--stream", choices=["load", "merge_extracts"]
    )
    add_command("publish", _publish, tables).add_argument(
        "--foreign-keys", action="store_true"
    )
    what_if = add_command("what-if", _run_what_if)
    what_if.add_argument(
        "--requests",
        help="entries with a request_id; a column they lack takes the option's value",
    )
    what_if.add_argument("--format", choices=["csv", "parquet"], default="csv")
    for name, (low, high) in REQUEST_RANGES.items():
        what_if.add_argument(
            f"--{name.replace('_', '-')}",
            type=float,
            default=REQUEST_DEFAULTS[name],
            help=f"{low} to {high}",
        )
    sql = add_command("sql", _run_sql, tables)
    sql_input = sql.add_mutually_exclusive_group(required=True)
    sql_input.add_argument("statement", nargs="?")
    sql_input.add_argument(
        "--script", help="a file of statements, separated by semicolons"
    )
    sql.add_argument(
        "--name",
        default="results",
        help="the results replace earlier ones in reports/sql/NAME",
    )
    sql.add_argument(
        "--bind",
        action="append",
        default=[],
        metavar="NAME=TEXT",
        help="value of :NAME",
    )
    stream = add_command("stream", _run_stream, parsing, tables)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--landing",
        required=True,
        help="folder with a sub-folder of arriving files per input",
    )
    stream.add_argument(
        "--interval",
        help="such as '1 minute'; default: stop once everything is processed",
    )
    return parser

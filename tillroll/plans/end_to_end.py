"""Resumable pipeline that runs the batch jobs in order, from a raw extract to scored customers.

Stages exchange data only through the output folder. Each stage writes a completion marker to
`progress/` when it finishes, and a restart skips the stages that have one.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame

from tillroll.models.boosting import Boosting
from tillroll.models.churn import CHURN_BOOSTING
from tillroll.models.forecast import FORECAST_BOOSTING
from tillroll.operators.sales import day_after_last_invoice, trading_years
from tillroll.operators.weekly import PRODUCT, weekly_sales
from tillroll.plans import churn, features, forecasting, reports, segmentation
from tillroll.plans.loading import load_and_verify
from tillroll.plans.outputs import Outputs
from tillroll.session import run_concurrently
from tillroll.settings import CHURN_DAYS, HOME_COUNTRY
from tillroll.sources import files
from tillroll.sources.extracts import RawSource
from tillroll.sources.publishing import (
    get_current_version,
    new_version,
    list_published_versions,
)
from tillroll.sources.tables import Tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunSettings:
    """Pipeline settings. `snapshot` defaults to the day after the last invoice, and `years` to all years with invoices."""

    snapshot: date | None = None
    years: tuple[int, ...] = ()
    churn_days: int = CHURN_DAYS
    home_country: str = HOME_COUNTRY
    churn_boosting: Boosting = CHURN_BOOSTING
    forecast_boosting: Boosting = FORECAST_BOOSTING


@dataclass(frozen=True)
class PipelineRun:
    """Pipeline stages downstream of the load. Each publishes its output and returns its main result."""

    tables: Tables
    outputs: Outputs
    settings: RunSettings

    @cached_property
    def snapshot(self) -> date:
        return self.settings.snapshot or day_after_last_invoice(self.tables.invoices)

    def business_reports(self) -> DataFrame:
        return reports.publish_business_reports(
            self.tables, self.outputs, self.snapshot
        )

    def exploration_reports(self) -> DataFrame:
        years = (
            self.settings.years
            or trading_years(self.tables.invoices)
            or [self.snapshot.year]
        )
        return reports.publish_exploration_reports(
            self.tables, self.outputs, self.snapshot, years, self.settings.home_country
        )

    def customer_features(self) -> DataFrame:
        return features.export_customer_features(
            self.tables, self.outputs, self.snapshot, self.settings.churn_days
        )

    def weekly_features(self) -> DataFrame:
        return features.export_weekly_features(self.tables, self.outputs)

    def churn_model(self) -> DataFrame:
        return churn.train_churn(self.outputs, self.settings.churn_boosting)

    def forecast_models(self) -> DataFrame:
        series_df = self.outputs.read_export("weekly_features")
        return forecasting.backtest_forecasters(
            series_df, self.outputs, boosting=self.settings.forecast_boosting
        )

    def segments(self) -> DataFrame:
        return segmentation.segment_customers(self.outputs)

    def dashboard(self) -> DataFrame:
        return reports.publish_dashboard_reports(
            self.tables, self.outputs, self.settings.home_country
        )

    def scoring(self) -> DataFrame:
        return churn.score_customers(
            self.outputs.read_export("customer_features"), self.outputs
        )

    def calibration(self) -> DataFrame:
        features_df = self.outputs.read_export("customer_features")
        return churn.calibrate_scores(
            features_df, self.outputs, self.settings.churn_boosting.seed
        )

    def win_back_list(self) -> DataFrame:
        clustered_df = self.outputs.read_export("clustered_customers")
        return churn.export_win_back_list(
            clustered_df, self.tables.customers, self.outputs
        )

    def outlook(self) -> DataFrame:
        return forecasting.forecast_ahead(weekly_sales(self.tables), self.outputs)

    def product_outlook(self) -> DataFrame:
        return forecasting.forecast_ahead(
            weekly_sales(self.tables, PRODUCT), self.outputs, PRODUCT
        )


# Each stage depends only on the tables and the outputs of earlier stage groups.
STAGE_GROUPS = (
    ("business_reports", "exploration_reports", "customer_features", "weekly_features"),
    ("churn_model", "forecast_models", "segments"),
    ("dashboard", "scoring"),
)
OPTIONAL_STAGES = ("calibration", "win_back_list", "outlook", "product_outlook")
STAGES = {
    name: getattr(PipelineRun, name)
    for stage_group in (*STAGE_GROUPS, OPTIONAL_STAGES)
    for name in stage_group
}


def run_pipeline(
    source: RawSource, outputs: Outputs, settings: RunSettings
) -> DataFrame:
    """Run the pending stages and return each customer's RFM metrics, segments and churn risk.

    An output folder belongs to a single run: resuming with different settings, or with input files
    that differ in name, size or modification time, raises `ValueError`. Stages within a group run
    concurrently. If one fails, later groups do not start.
    """
    spark = outputs.spark
    input_files = [file._asdict() for file in files.list_files(spark, source.path)]
    _register_or_validate_run(
        outputs,
        {"source": repr(source), "files": input_files, "settings": repr(settings)},
    )
    _run_stage_once(outputs, "load", partial(load_and_verify, source, outputs))
    run = PipelineRun(outputs.warehouse.tables(), outputs, settings)
    for stage_group in STAGE_GROUPS:
        run_concurrently(
            spark,
            [
                partial(_run_stage_once, outputs, name, partial(STAGES[name], run))
                for name in stage_group
            ],
        )

    clustered_df = outputs.read_export("clustered_customers").select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        "rfm_score",
        "segment",
        "churned",
        "cluster_name",
    )
    scored_df = outputs.read_report("churn", "scored_customers").select(
        "customer_id", "churn_probability"
    )
    return clustered_df.join(scored_df, "customer_id")


def _register_or_validate_run(outputs: Outputs, run_metadata: dict) -> None:
    spark = outputs.spark
    folder = f"{outputs.root}/progress/run"
    if not list_published_versions(spark, folder):
        with new_version(spark, folder) as path:
            files.write_json(spark, f"{path}/run.json", run_metadata)
    if (
        files.read_json(spark, f"{get_current_version(spark, folder)}/run.json")
        != run_metadata
    ):
        raise ValueError(
            f"{outputs.root} holds a run with other input files or settings; use a new folder"
        )


def _run_stage_once(outputs: Outputs, name: str, stage: Callable[[], object]) -> None:
    marker_path = f"{outputs.root}/progress/{name}.json"
    if files.exists(outputs.spark, marker_path):
        log.info("Stage %s is already finished", name)
        return
    log.info("Stage %s starts", name)
    stage()
    files.write_json(
        outputs.spark,
        marker_path,
        {"application": outputs.spark.sparkContext.applicationId},
    )
    log.info("Stage %s is finished", name)

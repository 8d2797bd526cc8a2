"""Report packs: related datasets, built together from one pass over the invoice items.

Each job publishes its datasets, replacing those of an earlier run, and returns a manifest. The
manifest is computed from the written data and lists each dataset's `row_count` and `control_total`,
the sum of one representative column.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, zeroifnull

from tillroll.functions.labels import lookup
from tillroll.operators import customer_reports, loyalty, revenue, rfm
from tillroll.operators.sales import order_totals
from tillroll.operators.shaping import union_all
from tillroll.operators.weekly import recent_weeks
from tillroll.plans.outputs import Outputs
from tillroll.schemas import MONEY_TYPE
from tillroll.settings import HOME_COUNTRY
from tillroll.sources.scratch import stage_as_parquet
from tillroll.sources.tables import Tables

# Maps each dataset name to its DataFrame and optional control total column.
ReportPack = Mapping[str, tuple[DataFrame, str | None]]


def publish_business_reports(
    tables: Tables, outputs: Outputs, snapshot_date: date
) -> DataFrame:
    """Publish the ten business reports."""
    orders_df = _stage_orders(tables)
    invoices_df = tables.invoices
    report_pack = {
        "monthly_revenue": (revenue.monthly_revenue(orders_df), "revenue"),
        "top_customers": (
            revenue.top_customers(orders_df, tables.customers),
            "total_revenue",
        ),
        "revenue_by_country": (
            revenue.revenue_by_country(orders_df, tables.customers),
            "revenue",
        ),
        "top_products": (revenue.top_products(tables), "total_qty_sold"),
        "monthly_aov": (revenue.monthly_aov(orders_df), "avg_order_value"),
        "order_frequency_distribution": (
            loyalty.order_frequency_distribution(invoices_df),
            "num_customers",
        ),
        "revenue_by_weekday": (revenue.revenue_by_weekday(orders_df), "orders"),
        "new_vs_returning": (
            loyalty.new_vs_returning(invoices_df),
            "returning_customers",
        ),
        "rfm_base": (
            rfm.rfm_base(orders_df, snapshot_date).orderBy(
                desc("monetary"), "customer_id"
            ),
            "recency_days",
        ),
        "cohort_retention": (loyalty.cohort_retention(invoices_df), "m1"),
    }
    return _publish_report_pack(outputs, "business", report_pack).withColumnRenamed(
        "dataset", "report"
    )


def publish_exploration_reports(
    tables: Tables,
    outputs: Outputs,
    snapshot_date: date,
    years: Sequence[int],
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Publish the datasets for the ten exploratory charts, plus the one-time buyer share that annotates chart 5."""
    orders_df = _stage_orders(tables)
    invoices_df = tables.invoices
    report_pack = {
        "monthly_revenue": (revenue.monthly_revenue(orders_df), "revenue"),
        "top_export_countries": (
            revenue.top_export_countries(orders_df, tables.customers, home_country),
            "revenue",
        ),
        "top_descriptions": (revenue.top_descriptions(tables), "qty"),
        "orders_by_weekday": (revenue.orders_by_weekday(invoices_df), "orders"),
        "order_count_histogram": (
            loyalty.order_count_histogram(invoices_df),
            "customers",
        ),
        "monthly_aov": (revenue.monthly_aov(orders_df), "avg_order_value"),
        "new_vs_returning": (loyalty.new_vs_returning(invoices_df), "new_customers"),
        "revenue_by_hour": (revenue.revenue_by_hour(orders_df), "revenue"),
        "rfm_histograms": (
            customer_reports.rfm_histograms(rfm.customer_rfm(orders_df, snapshot_date)),
            "customers",
        ),
        "yoy_revenue": (revenue.yoy_revenue(orders_df, years), f"revenue_{max(years)}"),
    }
    manifest_df = _publish_report_pack(
        outputs,
        "exploration",
        report_pack,
        one_time_buyer_share=loyalty.one_time_buyer_share(invoices_df),
    )
    chart_no = lookup(
        col("dataset"),
        {name: number for number, name in enumerate(report_pack, start=1)},
    )
    return manifest_df.select(chart_no.alias("chart_no"), "*")


def publish_dashboard_reports(
    tables: Tables, outputs: Outputs, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Publish the datasets for the overview, segment and forecast pages from the tables and exported features."""
    orders_df = _stage_orders(tables)
    clustered_df = outputs.read_export("clustered_customers")
    weekly_df = outputs.read_export("weekly_features")
    report_pack = {
        "overview_kpis": (
            customer_reports.overview_kpis(clustered_df),
            "total_revenue",
        ),
        "monthly_revenue": (revenue.monthly_revenue(orders_df), "unique_customers"),
        "top_export_countries": (
            revenue.top_export_countries(orders_df, tables.customers, home_country),
            "revenue",
        ),
        "segment_scorecard": (
            customer_reports.segment_scorecard(clustered_df),
            "customers",
        ),
        "segment_sample": (customer_reports.segment_sample(clustered_df), None),
        "segment_rfm_means": (customer_reports.segment_rfm_means(clustered_df), None),
        "weekly_features": (weekly_df, "orders"),
        "recent_weeks": (recent_weeks(weekly_df), "revenue"),
    }
    return _publish_report_pack(outputs, "dashboard", report_pack)


def _stage_orders(tables: Tables) -> DataFrame:
    return stage_as_parquet(
        order_totals(tables).select("invoice_date", "customer_id", "revenue")
    )


def _publish_report_pack(
    outputs: Outputs, topic: str, report_pack: ReportPack, **extra_reports: DataFrame
) -> DataFrame:
    published = outputs.report_all(
        topic, {name: df for name, (df, _) in report_pack.items()} | extra_reports
    )

    def build_manifest_row(name: str, control_col: str | None) -> DataFrame:
        total = (
            zeroifnull(F.sum(col(control_col).cast(MONEY_TYPE)))
            if control_col
            else lit(None)
        )
        return published[name].agg(
            lit(name).alias("dataset"),
            count("*").alias("row_count"),
            total.cast(MONEY_TYPE).alias("control_total"),
        )

    return union_all(
        build_manifest_row(name, control_col)
        for name, (_, control_col) in report_pack.items()
    )

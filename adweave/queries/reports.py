"""Report queries: row counts and the nine KPIs, aggregated by each dimension."""

from pyspark.sql import DataFrame, SparkSession

from adweave.jobs import reports as jobs
from adweave.plans import areas, reports
from adweave.sources.dataset import Dataset
from adweave.storage.database import ReportTable
from adweave.storage.scratch import new_scratch_path

# Aggregate the log before joining the dictionary so that popular apps do not skew the join.
SPEND_BY_APP = """
    WITH billed AS (
        SELECT
            coalesce(advertisersid, 0) AS advertisersid,
            coalesce(appid, '') AS appid,
            coalesce(appname, '') AS appname,
            count(*) AS n,
            sum(IF(abs(winprice) < double('inf'), winprice, 0)) AS cost,
            sum(IF(abs(adpayment) < double('inf'), adpayment, 0)) AS payment
        FROM ad
        WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1
        GROUP BY 1, 2, 3
    )
    SELECT
        advertisersid,
        coalesce(app_name, appname) AS app_name,
        sum(n) AS n_billed,
        sum(n) / sum(sum(n)) OVER (PARTITION BY advertisersid) AS billed_share,
        sum(cost) / 1000 AS ad_cost,
        sum(payment) / 1000 AS ad_payment
    FROM billed LEFT JOIN app_dict USING (appid)
    GROUP BY 1, 2
"""


def _get_log_and_output_paths(spark: SparkSession, folder: str) -> tuple[str, str]:
    return Dataset(spark, folder).path("ad_log"), new_scratch_path(spark, "report")


def location_count_table(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows per province and city, as published to a relational table."""
    table = ReportTable.configured_or_embedded(spark, jobs.COUNTS_TABLE_SETTING)
    return jobs.location_counts_to_database(
        spark, Dataset(spark, folder).path("ad_log"), table
    )


def location_count_text(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows per province and city, with the text line written for each."""
    return jobs.location_counts_text(spark, *_get_log_and_output_paths(spark, folder))


def location_count_json(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows per province and city, written as JSON in folders by location."""
    return jobs.location_counts_json(spark, *_get_log_and_output_paths(spark, folder))


def location_kpi_report(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, shows, clicks, bids, wins, cost and payment per province and city."""
    return jobs.location_report(spark, *_get_log_and_output_paths(spark, folder))


def location_kpi_billed_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write the location report with billing KPI definitions as JSON partitioned by location."""
    return jobs.location_billing_json(spark, *_get_log_and_output_paths(spark, folder))


def location_kpi_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the location report to the database history table and return the updated table."""
    table = ReportTable.configured_or_embedded(spark, jobs.HISTORY_TABLE_SETTING)
    return jobs.location_history(spark, Dataset(spark, folder).path("ad_log"), table)


def network_kpi_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the nine KPIs per network type."""
    return jobs.network_report(spark, *_get_log_and_output_paths(spark, folder))


def carrier_kpi_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the nine KPIs per mobile carrier."""
    return jobs.carrier_report(spark, *_get_log_and_output_paths(spark, folder))


def device_type_kpi_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the nine KPIs per device type: phone, tablet or other."""
    return jobs.device_type_report(spark, *_get_log_and_output_paths(spark, folder))


def os_kpi_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the nine KPIs per operating system."""
    return jobs.os_report(spark, *_get_log_and_output_paths(spark, folder))


def app_kpi_selected(spark: SparkSession, folder: str) -> DataFrame:
    """Report the nine KPIs for the monitored apps."""
    log_path, output_path = _get_log_and_output_paths(spark, folder)
    return jobs.app_report(
        spark, log_path, Dataset(spark, folder).path("app_dict_lines"), output_path
    )


def app_kpi_all(spark: SparkSession, folder: str) -> DataFrame:
    """Report the nine KPIs for every app, using app names from the dictionary."""
    dataset = Dataset(spark, folder)
    return reports.app_report(dataset.log(), dataset.app_names())


def business_area_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Report the nine KPIs per business area, matching rows to areas by their coordinates."""
    dataset = Dataset(spark, folder)
    known_areas = areas.merge_known_areas(
        dataset.table("area_cache"), dataset.table("geocode_responses")
    )
    return areas.build_area_report(dataset.log(), known_areas)


def raw_log_to_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Build all six daily reports from raw log text."""
    dataset = Dataset(spark, folder)
    return jobs.daily_reports(
        spark,
        dataset.path("ad_log_lines"),
        dataset.path("app_dict_lines"),
        new_scratch_path(spark, "reports"),
    )


def daily_kpi_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge incoming log lines into the stored KPIs per day and province and return the result."""
    dataset = Dataset(spark, folder)
    return jobs.merge_daily_metrics(
        spark,
        dataset.path("ad_log_lines"),
        new_scratch_path(spark, "daily"),
        history=dataset.path("ad_log"),
    )


def kpi_location_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Build the location report with subtotals, a grand total, and win and click rates."""
    return reports.build_location_rollup(Dataset(spark, folder).log())


def kpi_terminal_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of the nine KPIs over operating system, device type, network and carrier."""
    return reports.build_terminal_cube(Dataset(spark, folder).log())


def kpi_definition_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Report discrepancies between the operational and billing KPI definitions per province."""
    return reports.compare_kpi_definitions(Dataset(spark, folder).log())


def order_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each order's daily wins, cost and payment, plus its cumulative payment."""
    return reports.compute_order_spend(Dataset(spark, folder).log())


def top_apps_per_province(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten apps by impressions in each province."""
    dataset = Dataset(spark, folder)
    return reports.get_top_apps(dataset.log(), dataset.app_names())


def sql_view_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each advertiser's spend per app by running a SQL statement over named views."""
    log_path, output_path = _get_log_and_output_paths(spark, folder)
    app_dict_path = Dataset(spark, folder).path("app_dict_lines")
    return jobs.sql_report(spark, log_path, app_dict_path, SPEND_BY_APP, output_path)

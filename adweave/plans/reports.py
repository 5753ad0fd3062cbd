"""KPI reports by location, app, network, carrier, device type and operating system."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adweave.functions import metrics
from adweave.functions.metrics import (
    BILLED_DEFINITION,
    CORE_DEFINITION,
    METRICS,
    build_metric_aggs,
    build_metric_agg,
    build_rollup_aggs,
)
from adweave.functions.numbers import null_to_zero
from adweave.functions.text import sql_literal, null_to_empty
from adweave.functions.times import UNKNOWN_DAY, extract_log_day
from adweave.operators.grouping import top_per_group
from adweave.operators.joins import lookup_join
from adweave.storage.scratch import materialize

# Report labels for the log's codes: phone, tablet, and "other" for any unmapped code.
DEVICE_TYPE_LABELS = {1: "手机", 2: "平板"}
OS_LABELS = {1: "android", 2: "ios"}
OTHER_LABEL = "其他"

ALL_VALUES = "*"
LOCATION_DIMENSIONS = ("provincename", "cityname")
LOCATION_NAME = "concat('(', provincename, ',', cityname, ')')"
TERMINAL_DIMENSIONS = ("os", "device_type", "networkmannername", "ispname")


def code_to_label(column: str, labels: Mapping[int, str]) -> str:
    """Build a CASE expression mapping codes in ``column`` to labels, e.g. for custom dimensions."""
    cases = " ".join(
        f"WHEN {code} THEN {sql_literal(label)}" for code, label in labels.items()
    )
    return f"CASE {column} {cases} ELSE '{OTHER_LABEL}' END"


DIMENSIONS = {
    **{
        name: null_to_empty(name)
        for name in (
            *LOCATION_DIMENSIONS,
            "appid",
            "appname",
            "networkmannername",
            "ispname",
        )
    },
    "device_type": code_to_label("devicetype", DEVICE_TYPE_LABELS),
    "os": code_to_label("client", OS_LABELS),
    "log_day": extract_log_day("requestdate"),
}

# Maps each daily report name to its grouping dimensions.
DAILY_REPORTS = {
    "location": LOCATION_DIMENSIONS,
    "app": ("appid", "appname"),
    "network": ("networkmannername",),
    "carrier": ("ispname",),
    "device_type": ("device_type",),
    "os": ("os",),
}


def _resolve_group_keys(group_by: Sequence[str | Column]) -> list[Column]:
    return [
        F.expr(f"{DIMENSIONS[key]} AS {key}") if isinstance(key, str) else key
        for key in group_by
    ]


def build_kpi_report(
    log: DataFrame,
    group_by: Sequence[str | Column],
    definition: metrics.MetricDefinition = CORE_DEFINITION,
) -> DataFrame:
    """Compute the nine KPIs per group. ``group_by`` takes ``DIMENSIONS`` keys or custom columns."""
    return log.groupBy(*_resolve_group_keys(group_by)).agg(
        *build_metric_aggs(definition)
    )


def count_by_location(log: DataFrame) -> DataFrame:
    """The log rows per province and city, as ``ct``."""
    return (
        log.groupBy(*_resolve_group_keys(LOCATION_DIMENSIONS))
        .agg(F.count("*").alias("ct"))
        .select("ct", *LOCATION_DIMENSIONS)
    )


def _with_app_name(df: DataFrame, app_names: DataFrame) -> DataFrame:
    """Add the dictionary's ``app_name`` to aggregated rows, falling back to the logged name."""
    return lookup_join(df, app_names, ["appid"]).withColumn(
        "app_name", F.coalesce("app_name", "appname")
    )


def app_report(
    log: DataFrame, app_names: DataFrame, include_apps: Sequence[str] | None = None
) -> DataFrame:
    """Compute KPIs per app name across its packages, optionally filtered to ``include_apps``."""
    app_kpis = _with_app_name(build_kpi_report(log, ["appid", "appname"]), app_names)
    if include_apps is not None:
        app_kpis = app_kpis.filter(F.col("app_name").isin(list(include_apps)))
    return app_kpis.groupBy("app_name").agg(*build_rollup_aggs())


def daily_reports(log: DataFrame, app_names: DataFrame) -> DataFrame:
    """Build all ``DAILY_REPORTS`` in one scan of the log, identified by the ``report`` column."""
    group_structs = ", ".join(
        f"struct('{report}' AS report, {DIMENSIONS[group_by[0]]} AS group_name, "
        f"{DIMENSIONS[group_by[1]] if group_by[1:] else repr('')} AS subgroup_name)"
        for report, group_by in DAILY_REPORTS.items()
    )
    keys = ["report", "group_name", "subgroup_name"]
    totals = (
        log.selectExpr("*", f"inline(array({group_structs}))")
        .groupBy(*keys)
        .agg(*build_metric_aggs())
    )
    totals_with_app_keys = totals.selectExpr(
        "*", "IF(report = 'app', group_name, NULL) AS appid", "subgroup_name AS appname"
    )
    return (
        _with_app_name(totals_with_app_keys, app_names)
        .groupBy(
            "report",
            F.expr("IF(report = 'app', app_name, group_name) AS group_name"),
            F.expr("IF(report = 'app', '', subgroup_name) AS subgroup_name"),
        )
        .agg(*build_rollup_aggs())
    )


def build_location_rollup(log: DataFrame) -> DataFrame:
    """Roll up KPIs to city, province and grand total levels, with win and click rates."""
    return (
        build_kpi_report(log, LOCATION_DIMENSIONS)
        .rollup(*LOCATION_DIMENSIONS)
        .agg(F.grouping_id().alias("rolled_up"), *build_rollup_aggs())
        .selectExpr(
            "CASE rolled_up WHEN 0 THEN 'city' WHEN 1 THEN 'province' ELSE 'total' END AS grain",
            *_label_subtotals(LOCATION_DIMENSIONS),
            *METRICS,
            "try_divide(bid_num_success, bid_num_participate) AS win_rate",
            "try_divide(ad_num_click, ad_num_show) AS click_rate",
        )
    )


def build_terminal_cube(log: DataFrame) -> DataFrame:
    """Build a KPI cube over OS, device type, network and carrier.

    Pre-aggregates to the finest grain so the 16 grouping sets replicate groups instead of log rows.
    """
    return (
        build_kpi_report(log, TERMINAL_DIMENSIONS)
        .cube(*TERMINAL_DIMENSIONS)
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *build_rollup_aggs())
        .selectExpr("rolled_up", *_label_subtotals(TERMINAL_DIMENSIONS), *METRICS)
    )


def _label_subtotals(dimensions: Sequence[str]) -> list[str]:
    return [f"coalesce({name}, '{ALL_VALUES}') AS {name}" for name in dimensions]


def compare_kpi_definitions(log: DataFrame) -> DataFrame:
    """Compare core and billed KPIs per province, counting rows matched by only one definition."""
    comparisons = ", ".join(f"""struct(
            '{name}' AS metric,
            double({build_metric_agg(name, CORE_DEFINITION)}) AS core_value,
            double({build_metric_agg(name, BILLED_DEFINITION)}) AS billed_value,
            count_if((({CORE_DEFINITION[name]}) IS TRUE) != (({BILLED_DEFINITION[name]}) IS TRUE)) AS n_disputed
        )""" for name in METRICS)
    return (
        log.groupBy(*_resolve_group_keys(["provincename"]))
        .agg(F.expr(f"array({comparisons}) AS comparisons"))
        .selectExpr("provincename", "inline_outer(comparisons)")
    )


def compute_order_spend(log: DataFrame) -> DataFrame:
    """Compute each order's daily wins, cost and payment, and its cumulative payment."""
    order_keys = ["advertisersid", "adorderid"]
    # The window runs over each order's daily aggregates rather than its raw log rows.
    cumulative_window = Window.partitionBy(*order_keys).orderBy("log_day")
    return (
        log.filter(metrics.WON)
        .withColumn("advertisersid", F.expr(null_to_zero("advertisersid")))
        .groupBy(*order_keys, *_resolve_group_keys(["log_day"]))
        .agg(
            F.count("*").alias("n_wins"),
            *(
                F.expr(f"{build_metric_agg(name)} AS {name}")
                for name in metrics.PRICE_COLUMNS
            ),
        )
        .filter(F.col("log_day") != UNKNOWN_DAY)
        .withColumn("payment_to_date", F.sum("ad_payment").over(cumulative_window))
    )


def get_top_apps(log: DataFrame, app_names: DataFrame, k: int = 10) -> DataFrame:
    """Return each province's top ``k`` named apps by impressions, with their impression share."""
    impression_counts = (
        log.filter(metrics.IMPRESSION)
        .groupBy(*_resolve_group_keys(["provincename", "appid", "appname"]))
        .count()
    )
    app_impressions = materialize(
        _with_app_name(impression_counts, app_names)
        .filter("app_name != ''")
        .groupBy("provincename", "app_name")
        .agg(F.sum("count").alias("ad_num_show"))
    )
    totals = app_impressions.groupBy("provincename").agg(
        F.sum("ad_num_show").alias("total")
    )
    order_by = [F.desc("ad_num_show"), "app_name"]
    top_apps = top_per_group(app_impressions, ["provincename"], order_by, k, "app_rank")
    return top_apps.join(totals, "provincename").selectExpr(
        "provincename",
        "app_rank",
        "app_name",
        "ad_num_show",
        "ad_num_show / total AS show_share",
    )


def metrics_as_doubles(report: DataFrame, name_expr: str, alias: str) -> DataFrame:
    """Select the SQL expression ``name_expr`` as ``alias``, and the nine KPIs cast to double."""
    return report.selectExpr(
        f"{name_expr} AS {alias}", *(f"double({m}) AS {m}" for m in METRICS)
    )


def format_report_lines(report: DataFrame, name_expr: str) -> DataFrame:
    """Format a report as comma-separated lines such as ``Wifi,12.0,9.0,...``."""
    return metrics_as_doubles(report, name_expr, "name").selectExpr(
        "concat_ws(',', *) AS line"
    )

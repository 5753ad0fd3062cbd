"""Operational and billing definitions of the nine metrics used in every report.

A definition maps each metric to a row predicate. Seven metrics count the matching rows;
``ad_cost`` and ``ad_payment`` sum their prices, which are logged per thousand (CPM).
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from adweave.functions.numbers import finite_or_null

MetricDefinition = Mapping[str, str]

IMPRESSION = "requestmode = 2 AND iseffective = 1"
CLICK = "requestmode = 3 AND iseffective = 1"
BILLABLE = "iseffective = 1 AND isbilling = 1"
BID = f"{BILLABLE} AND isbid = 1"
WON = f"{BID} AND iswin = 1 AND adorderid != 0"

CORE_DEFINITION: MetricDefinition = {
    "request_num_total": "requestmode = 1 AND processnode IN (1, 2, 3)",
    "request_num_valid": "requestmode = 1 AND processnode IN (2, 3)",
    "request_num_ad": "requestmode = 1 AND processnode = 3",
    "ad_num_show": IMPRESSION,
    "ad_num_click": CLICK,
    "bid_num_participate": BID,
    "bid_num_success": WON,
    "ad_cost": WON,
    "ad_payment": WON,
}
"""Operational definition: cost and payment include only winning bids with an ad order."""

BILLED_DEFINITION: MetricDefinition = {
    "request_num_total": "requestmode = 1 AND processnode >= 1",
    "request_num_valid": "requestmode = 1 AND processnode >= 2",
    "request_num_ad": "requestmode = 1 AND processnode = 3",
    "bid_num_participate": BID,
    "bid_num_success": f"{BILLABLE} AND iswin = 1 AND adorderid != 0",
    "ad_num_show": f"{BILLABLE} AND requestmode = 2",
    "ad_num_click": f"{BILLABLE} AND requestmode = 3",
    "ad_cost": f"{BILLABLE} AND iswin = 1",
    "ad_payment": f"{BILLABLE} AND iswin = 1",
}
"""Billing definition: only billable impressions and clicks count, and every billable win is charged."""

METRICS = tuple(CORE_DEFINITION)
PRICE_COLUMNS = {"ad_cost": "winprice", "ad_payment": "adpayment"}
METRICS_SCHEMA = ", ".join(
    f"{name} {'double' if name in PRICE_COLUMNS else 'bigint'}" for name in METRICS
)


def build_metric_agg(name: str, definition: MetricDefinition = CORE_DEFINITION) -> str:
    """Build the SQL aggregate expression for one metric over log rows."""
    if name in PRICE_COLUMNS:
        return f"coalesce(sum(IF({definition[name]}, {finite_or_null(PRICE_COLUMNS[name])}, NULL)), 0) / 1000"
    return f"count_if({definition[name]})"


def build_metric_aggs(definition: MetricDefinition = CORE_DEFINITION) -> list[Column]:
    """Build the aggregate columns for all nine metrics over log rows."""
    return [
        F.expr(f"{build_metric_agg(name, definition)} AS {name}") for name in definition
    ]


def build_rollup_aggs() -> list[Column]:
    """Build the aggregate columns that roll up all nine metrics from a finer-grained report."""
    return [F.expr(f"sum({name}) AS {name}") for name in METRICS]

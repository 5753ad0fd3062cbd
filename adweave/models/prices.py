"""Win price prediction for ad auctions.

The model is a linear regression on log price. Its prediction therefore estimates the median price,
which minimizes absolute error, and is always positive.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweave.functions.metrics import WON
from adweave.functions.numbers import finite_or_null
from adweave.functions.text import has_text
from adweave.functions.times import format_epoch_seconds
from adweave.models import learning
from adweave.sources.ad_log import filter_timestamped_rows
from adweave.storage.scratch import materialize

# All features are available before the auction ends.
_LOG_PRICE_EXPRS = {
    f"log_{price_col}": f"ln({finite_or_null(price_col)})"
    for price_col in ("bidfloor", "bidprice")
}
CATEGORICAL_FEATURES = {
    "slot": "adspacetype",
    "exchange": "adplatformproviderid",
    "app_kind": "apptype",
    "system": "client",
    "province": "provincename",
}
NUMERIC_FEATURES = {
    name: f"coalesce({expr}, 0)" for name, expr in _LOG_PRICE_EXPRS.items()
} | {f"no_{name}": f"double({expr} IS NULL)" for name, expr in _LOG_PRICE_EXPRS.items()}
NUM_FEATURES = 1 << 12
PRIOR_STRENGTH = 0.5

# Clamping the log price to +/- this bound keeps exp() a finite, positive double.
_MAX_LOG_PRICE = 700


def extract_won_auctions(log_df: DataFrame) -> DataFrame:
    """Return the time and price of each session's earliest win, breaking ties by lowest price.

    Features also come from an earliest win, but their tie-break does not use the win price.
    """
    wins_df = filter_timestamped_rows(
        log_df.filter(
            f"{WON} AND {finite_or_null('winprice')} > 0 AND {has_text('sessionid')}"
        )
    )
    numeric_exprs = [f"{expr} AS {name}" for name, expr in NUMERIC_FEATURES.items()]
    feature_exprs = [
        *learning.build_categorical_exprs(CATEGORICAL_FEATURES),
        *numeric_exprs,
    ]
    price_struct = F.struct("seconds", "winprice")
    feature_struct = F.struct("seconds", *CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
    return (
        wins_df.selectExpr("sessionid", "seconds", "winprice", *feature_exprs)
        .groupBy("sessionid")
        .agg(
            F.min(price_struct)["winprice"].alias("winprice"),
            F.min(feature_struct).alias("win"),
        )
        .selectExpr(
            "sessionid",
            f"{format_epoch_seconds('win.seconds')} AS win_time",
            "winprice",
            "win.*",
        )
    )


def predict_prices(
    log_df: DataFrame, first_predicted_day: str, model_dir: str
) -> DataFrame:
    """Train on wins before ``first_predicted_day``; return a ``predicted_price`` for the rest."""
    auctions_df = materialize(extract_won_auctions(log_df))
    examples_df = learning.with_features(
        auctions_df, [*CATEGORICAL_FEATURES, *NUMERIC_FEATURES], NUM_FEATURES
    )
    is_train = F.col("win_time") < first_predicted_day
    train_df = examples_df.filter(is_train).select(
        "features", F.log("winprice").alias("label")
    )
    model = learning.fit_and_save(
        LinearRegression(solver="l-bfgs"), train_df, model_dir, PRIOR_STRENGTH
    )

    holdout_df = examples_df.filter(~is_train)
    if model:
        holdout_df = model.transform(holdout_df)
    else:
        # Fall back to the bid floor when there is no training data.
        holdout_df = holdout_df.withColumn("prediction", F.col("log_bidfloor"))
    predictions_df = holdout_df.selectExpr(
        "sessionid",
        "win_time",
        "winprice",
        f"exp(greatest(least(prediction, {_MAX_LOG_PRICE}), -{_MAX_LOG_PRICE})) AS predicted_price",
    )
    metrics_df = predictions_df.selectExpr(
        "count(*) AS n_examples",
        "avg(winprice) AS mean_price",
        "avg(abs(predicted_price - winprice)) AS mean_absolute_error",
    )
    learning.save_evaluation_metrics(metrics_df, model_dir)
    return predictions_df

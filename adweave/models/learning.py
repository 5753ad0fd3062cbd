"""Shared helpers for feature encoding, model training, persistence and evaluation."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ITERATIONS = 25
_SCORE_BINS = 10_000
_EXAMPLES_PER_TASK = 200_000
_MIN_TASKS = 4


def build_categorical_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Build select expressions for categorical features, mapping null to the empty string."""
    return [
        f"coalesce(string({expr}), '') AS {name}" for name, expr in expressions.items()
    ]


def with_features(
    df: DataFrame, input_cols: Sequence[str], n_features: int
) -> DataFrame:
    """Add a ``features`` vector, using numeric columns as is and string columns as categoricals.

    Features are hashed into ``n_features`` buckets, so unseen categories need no vocabulary.
    """
    hasher = FeatureHasher(
        inputCols=list(input_cols), outputCol="features", numFeatures=n_features
    )
    return hasher.transform(df)


def get_num_training_partitions(n_examples: int) -> int:
    """Return a low partition count, since each task sends a model-sized aggregate per iteration."""
    return max(_MIN_TASKS, math.ceil(n_examples / _EXAMPLES_PER_TASK))


def fit_and_save(
    estimator: Estimator, train_df: DataFrame, model_dir: str, prior_strength: float
) -> Model | None:
    """Fit a linear model, save it under ``model_dir`` and reload it. Return None for empty input.

    ``prior_strength`` is the regularization strength in units of examples. It shrinks the
    coefficients of rare features towards 0 and has less effect as the training set grows.
    """
    n_examples = train_df.count()
    if n_examples == 0:
        return None
    params = {
        "regParam": prior_strength / n_examples,
        "standardization": False,
        "maxIter": MAX_ITERATIONS,
    }
    model = estimator.setParams(**params).fit(
        train_df.coalesce(get_num_training_partitions(n_examples))
    )
    model.save(f"{model_dir}/model")
    return type(model).load(f"{model_dir}/model")


def fit_classifier(
    train_df: DataFrame, label_col: str, model_dir: str, prior_strength: float
) -> Model | None:
    """Fit a logistic regression of ``label_col`` on ``features`` using :func:`fit_and_save`."""
    estimator = LogisticRegression(labelCol="label", family="binomial", tol=1e-4)
    labelled_df = train_df.select(
        "features", F.col(label_col).cast("double").alias("label")
    )
    return fit_and_save(estimator, labelled_df, model_dir, prior_strength)


def with_probability(model: Model | None, df: DataFrame, output_col: str) -> DataFrame:
    """Add the positive-class probability as ``output_col``, defaulting to 0.5 without a model."""
    if model is None:
        return df.withColumn(output_col, F.lit(0.5))
    scored_df = model.transform(df)
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def evaluate_classifier(
    scored_df: DataFrame, label: Column, probability: Column
) -> DataFrame:
    """Return one row with the example count, positive rate, mean probability and ROC AUC.

    Probabilities are binned first, so the ranking is done over at most 10,000 rows.
    """
    bins_df = scored_df.groupBy(F.floor(probability * _SCORE_BINS).alias("bin")).agg(
        F.count_if(label).alias("positives"),
        F.count_if(~label).alias("negatives"),
        F.sum(probability).alias("expected"),
    )
    # Mann-Whitney U: for each positive, count the negatives in lower bins plus half of the ties.
    u_statistic_expr = """
        aggregate(
            sort_array(collect_list(struct(bin, positives, negatives))),
            struct(0D AS below, 0D AS pairs),
            (so_far, next) -> struct(
                so_far.below + next.negatives AS below,
                so_far.pairs + next.positives * (so_far.below + next.negatives / 2) AS pairs
            )
        ).pairs
    """
    return bins_df.selectExpr(
        "coalesce(sum(positives + negatives), 0) AS n_examples",
        "sum(positives) / sum(positives + negatives) AS positive_rate",
        "sum(expected) / sum(positives + negatives) AS mean_probability",
        f"try_divide({u_statistic_expr}, double(sum(positives)) * sum(negatives)) AS roc_area",
    )


def save_evaluation_metrics(metrics_df: DataFrame, model_dir: str) -> None:
    """Write the evaluation metrics as JSON alongside the saved model."""
    metrics_df.write.json(f"{model_dir}/quality")

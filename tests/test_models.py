"""Tests for model quality on held-out data and robustness to edge-case or empty input."""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from adweave.jobs import models as jobs
from adweave.models import clicks, interests, links, prices
from adweave.queries import models as queries
from adweave.queries.models import FIRST_SCORED_DAY
from adweave.queries.plain_sql import load_sql
from adweave.sources.dataset import Dataset
from adweave.storage.scratch import materialize
from tests.measures import evaluate_clustering, roc_area
from tests.support import WON, make_log_df, read_text, run_sql, write_dataset


@pytest.fixture
def sample(spark, data_root) -> Dataset:
    return Dataset(spark, str(data_root / "sf0.01"))


def read_quality_metrics(folder: Path) -> dict:
    (line,) = read_text(folder / "quality")
    return json.loads(line)


def test_clicks_are_predicted_without_target_leakage(sample, tmp_path):
    scored_df = clicks.score_impressions(
        sample.log(), FIRST_SCORED_DAY, str(tmp_path / "all")
    )
    scored_pdf = scored_df.orderBy("sessionid").toPandas()
    auc = roc_area(scored_pdf.clicked, scored_pdf.click_probability)
    assert auc >= 0.62
    assert scored_pdf.click_probability.mean() == pytest.approx(
        scored_pdf.clicked.mean(), abs=0.06
    )
    assert read_quality_metrics(tmp_path / "all")["roc_area"] == pytest.approx(
        auc, abs=0.005
    )

    is_held_out_click = F.col("sessionid").isin(list(scored_pdf.sessionid)) & (
        F.col("requestmode") == 3
    )
    rescored_df = clicks.score_impressions(
        sample.log().where(~is_held_out_click), FIRST_SCORED_DAY, str(tmp_path)
    )
    rescored_pdf = rescored_df.orderBy("sessionid").toPandas()
    assert rescored_pdf.clicked.sum() == 0
    assert np.allclose(
        rescored_pdf.click_probability, scored_pdf.click_probability, atol=1e-6
    )


def test_prices_are_predicted_without_target_leakage(sample, tmp_path):
    scored_df = prices.predict_prices(
        sample.log(), FIRST_SCORED_DAY, str(tmp_path / "all")
    )
    scored_pdf = scored_df.orderBy("sessionid").toPandas()
    wins_pdf = prices.extract_won_auctions(sample.log()).toPandas()
    train_median = wins_pdf.winprice[wins_pdf.win_time < FIRST_SCORED_DAY].median()
    mae = (scored_pdf.predicted_price - scored_pdf.winprice).abs().mean()
    assert mae <= 0.7 * (scored_pdf.winprice - train_median).abs().mean()
    assert read_quality_metrics(tmp_path / "all")[
        "mean_absolute_error"
    ] == pytest.approx(mae)

    factor = F.when(F.col("sessionid").isin(list(scored_pdf.sessionid)), 3).otherwise(1)
    scaled_columns = {
        name: F.col(name) * factor for name in ("winprice", "cnywinprice", "adpayment")
    }
    scaled_log_df = sample.log().withColumns(scaled_columns)
    rescored_df = prices.predict_prices(scaled_log_df, FIRST_SCORED_DAY, str(tmp_path))
    assert np.allclose(
        rescored_df.orderBy("sessionid").toPandas().predicted_price,
        scored_pdf.predicted_price,
    )


def test_swapping_prices_of_tied_wins_does_not_change_features(spark):
    def collect_won_auctions(*winprices: float):
        win = WON | {"sessionid": "s", "requestdate": "2024-06-15 10:00:00"}
        rows = [
            win | {"bidfloor": 9.0**n, "winprice": price}
            for n, price in enumerate(winprices)
        ]
        return prices.extract_won_auctions(make_log_df(spark, *rows)).collect()

    assert collect_won_auctions(100.0, 200.0) == collect_won_auctions(200.0, 100.0)


def test_distinct_keywords_have_distinct_feature_indices(spark, tmp_path):
    tags_df = spark.range(70_000).selectExpr(
        "string(id % 7) user_id", "'K' || id tag", "1L weight"
    )
    vectors = interests.build_unit_vectors(
        materialize(tags_df), str(tmp_path)
    ).collect()
    assert sorted(index for row in vectors for index in row.features.indices) == list(
        range(70_000)
    )


def test_segments_are_cohesive_saved_and_deterministic(spark, sample, tmp_path):
    def run_segmentation(run_name: str):
        paths = (
            sample.path("ad_log"),
            sample.path("stop_words"),
            str(tmp_path / run_name),
        )
        return (
            jobs.segment_users(spark, *paths)
            .toPandas()
            .set_index("user_id")
            .sort_index()
        )

    users_pdf = run_segmentation("first")
    user_tags_pdf = run_sql(sample.folder, load_sql("tag_keywords")).to_pandas()
    nearest_centroid_rate, residual_variance_ratio = evaluate_clustering(
        user_tags_pdf, users_pdf.segment
    )
    assert set(users_pdf.segment) == set(range(8))
    assert nearest_centroid_rate >= 0.9 and residual_variance_ratio <= 0.88
    assert users_pdf.n_tags.to_dict() == user_tags_pdf.user_id.value_counts().to_dict()
    sizes_df = spark.read.parquet(str(tmp_path / "first" / "sizes"))
    assert dict(sizes_df.collect()) == users_pdf.segment.value_counts().to_dict()
    assert run_segmentation("second").equals(users_pdf)


def test_lookalike_scores_rank_seed_audience_higher(spark, sample, tmp_path):
    paths = map(sample.path, ("ad_log", "app_dict_lines", "stop_words"))
    users_pdf = jobs.find_lookalikes(spark, *paths, str(tmp_path), "QelmoTV").toPandas()
    assert roc_area(users_pdf.in_audience, users_pdf.score) >= 0.7
    prospects_pdf = spark.read.parquet(str(tmp_path / "prospects")).toPandas()
    assert set(prospects_pdf.user_id) == set(users_pdf.user_id[~users_pdf.in_audience])


def test_empty_seed_audience_yields_equal_scores(spark, awkward_folder, tmp_path):
    paths = map(
        Dataset(spark, awkward_folder).path, ("ad_log", "app_dict_lines", "stop_words")
    )
    users_pdf = jobs.find_lookalikes(
        spark, *paths, str(tmp_path), "no such app"
    ).toPandas()
    assert users_pdf.score.nunique(dropna=False) == 1


def test_link_predictions_generalize_to_held_out_pairs(spark, data_root, tmp_path):
    log_path = Dataset(spark, str(data_root / "sf0.1")).path("ad_log")
    links_pdf = jobs.link_persons(spark, log_path, str(tmp_path)).toPandas()
    held_out_labels = links_pdf.digest_match[links_pdf.held_out].dropna()
    assert len(held_out_labels) >= 50 and held_out_labels.mean() >= 0.9
    quality = read_quality_metrics(tmp_path)
    assert quality["roc_area"] >= 0.95
    assert quality["recall"] == links_pdf.digest_match.sum() / quality["n_proven_pairs"]
    assert quality["recall"] <= quality["candidate_recall"] <= 1
    assert not links_pdf.duplicated(["person_a", "person_b"]).any()


def test_persons_sharing_an_ip_are_paired_and_unshared_ips_reduce_overlap(
    spark, tmp_path
):
    rows = [{"imei": "stranger", "ip": "home"}] * 9 + [{"imei": "half", "ip": "home"}]
    rows += [{"mac": "other half", "ip": "home"}]
    rows += [{"imei": imei, "ip": f"{imei} {n}"} for imei in "xy" for n in range(1000)]
    rows += [{"imei": imei, "ip": "gateway"} for imei in "xy"]
    links.predict_links(make_log_df(spark, *rows), str(tmp_path))
    candidate_pairs = spark.read.parquet(str(tmp_path / "pairs")).collect()
    ip_overlaps = {
        (row.person_a, row.person_b): row.features[0] for row in candidate_pairs
    }
    assert ip_overlaps["IM: half", "MC: other half"] == 1
    assert ip_overlaps["IM: x", "IM: y"] < 0.05


OUTPUT_RANGES = [
    (queries.click_model, "click_probability", 0, 1),
    (queries.win_price_model, "predicted_price", 1e-300, 1e300),
    (queries.user_interest_clusters, "segment", 0, 7),
    (queries.lookalike_audience, "score", 0, 1),
    (queries.identity_probable_links, "probability", 0.5, 1),
]


@pytest.mark.parametrize(("query", "column", "low", "high"), OUTPUT_RANGES)
def test_models_handle_edge_case_and_empty_logs(
    spark, awkward_folder, tmp_path, query, column, low, high
):
    assert query(spark, awkward_folder).toPandas()[column].between(low, high).all()
    assert query(spark, write_dataset(tmp_path)).isEmpty()

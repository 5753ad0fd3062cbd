"""Tests that approximate results match exact results within their stated error bounds."""

import numpy as np
import pytest

from adweave.jobs.loading import load_log_files
from adweave.jobs.reach import update_app_reach
from adweave.operators import similarity
from adweave.queries import engagement, tags
from adweave.queries.plain_sql import load_sql
from tests.measures import build_jaccard_matrix
from tests.support import (
    make_log_row,
    collect_sorted_rows,
    run_sql,
    write_table,
    write_text,
)


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, awkward_folder) -> str:
    return str(data_root / "sf0.01") if request.param == "sample" else awkward_folder


def test_reach_is_within_five_percent(spark, folder):
    exact_sql = f"""
        SELECT coalesce(appid, ''), period, count(*), count(DISTINCT user_id)
        FROM ({load_sql("identified_log")}), unnest([left(requestdate, 10), 'all']) AS p(period)
        WHERE ({load_sql("valid_time")}) IS NOT NULL
        GROUP BY ALL
    """
    expected = sorted(collect_sorted_rows(run_sql(folder, exact_sql)))
    actual = sorted(collect_sorted_rows(engagement.approx_app_reach(spark, folder)))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.05, abs=2
    )


def test_reach_sketches_merge_across_logs(spark, tmp_path):
    for name, users in (("first", "ab"), ("second", "bc"), ("second", "bc")):
        rows = [
            make_log_row(imei=user, requestdate="2024-06-10 10:00:00") for user in users
        ]
        log_path = write_table("ad_log", rows, tmp_path / f"{name}.parquet")
        reach = update_app_reach(spark, log_path, str(tmp_path / "reach"))
    assert collect_sorted_rows(reach) == [("", "2024-06-10", 4, 3), ("", "all", 4, 3)]


def test_incremental_reach_counts_each_file_once(spark, tmp_path):
    def update_and_count_rows(log_path: str, store_name: str) -> int:
        reach = update_app_reach(spark, log_path, str(tmp_path / store_name))
        return reach.where("log_day = 'all'").first().n_rows

    log_dir = tmp_path / "log"
    partitioned_path = str(tmp_path / "by-day")
    for n_days, day in enumerate((10, 11, 12), 1):
        row = make_log_row(imei="a", requestdate=f"2024-06-{day} 10:00:00")
        write_table("ad_log", [row], log_dir / f"{day}.parquet")
        assert update_and_count_rows(str(log_dir), "of folder") == n_days
    assert update_and_count_rows(f"{log_dir.as_uri()}/", "of folder") == 3

    load_log_files(
        spark,
        write_text(tmp_path / "none.log", []),
        partitioned_path,
        history=str(log_dir),
    )
    assert (
        update_and_count_rows(f"{partitioned_path}@2024-06-10..2024-06-11", "of days")
        == 2
    )
    assert (
        update_and_count_rows(f"{partitioned_path}@2024-06-11..2024-06-12", "of days")
        == 3
    )


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    exact_sql = f"""
        SELECT coalesce(adplatformproviderid, 0), coalesce(adspacetype, 0), list(winprice)
        FROM ad_log
        WHERE {load_sql("won")} AND isfinite(winprice) AND winprice > 0
        GROUP BY ALL
    """
    expected = sorted(collect_sorted_rows(run_sql(folder, exact_sql)))
    actual = sorted(
        collect_sorted_rows(engagement.approx_win_price_quantiles(spark, folder))
    )
    for row, (*group_key, prices) in zip(actual, expected, strict=True):
        n = len(prices)
        assert row[:3] == (*group_key, n)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = 1 + np.flatnonzero(np.sort(prices) == estimate)
            assert abs(ranks - quantile * n).min() <= 0.01 * n + 1


def test_frequent_keywords_match_exact_result(spark, folder):
    exact_sql = """
        SELECT piece, count(*)
        FROM (SELECT unnest(string_split(keywords, '|')) AS piece FROM ad_log)
        WHERE length(piece) BETWEEN 3 AND 8 AND piece NOT IN (SELECT word FROM stop_words)
        GROUP BY piece
        QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
    """
    actual = engagement.approx_frequent_keywords(spark, folder)
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        run_sql(folder, exact_sql)
    )


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1", "awkward"])
def test_similar_user_recall_is_at_least_95_percent(
    spark, data_root, awkward_folder, name
):
    folder = awkward_folder if name == "awkward" else str(data_root / name)
    exact_jaccard = build_jaccard_matrix(
        run_sql(folder, load_sql("tag_keywords")).to_pandas(), min_tags=5
    )
    actual = tags.approx_similar_users(spark, folder).collect()
    assert len(actual) == len({row.user_id for row in actual})
    assert len(actual) >= 0.95 * (exact_jaccard.max(axis=1) >= 0.5).sum()
    for user, similar_user, score in actual:
        assert (
            score == pytest.approx(exact_jaccard.loc[user, similar_user])
            and score >= 0.5
        )


def test_candidate_pair_count_is_linear_for_identical_sets(spark):
    identical_sets = spark.range(3000).selectExpr(
        "id AS member", "explode(sequence(1, 6)) AS item"
    )
    assert (
        similarity.find_candidate_pairs(
            similarity.build_minhash_signatures(identical_sets, 5)
        ).count()
        == 2999
    )

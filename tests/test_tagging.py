"""Test tag families against manually computed expected tags."""

import pytest
from pyspark.sql import functions as F

from adweave.plans import families
from adweave.plans.audiences import AudienceRule
from adweave.plans.tagging import TagFamily, TagRule, generate_tags, compute_tag_weights
from adweave.sources.dataset import Dataset
from adweave.storage.scratch import materialize
from tests.support import make_log_df, collect_sorted_rows


def collect_tag_weights(spark, tag_families, *rows) -> dict:
    log_df = make_log_df(spark, *({"imei": "one"} | row for row in rows))
    return dict(
        compute_tag_weights(log_df, tag_families).select("tag", "weight").collect()
    )


def test_default_families_produce_expected_tag_weights(spark, awkward_folder):
    dataset = Dataset(spark, awkward_folder)
    tag_families = families.build_default_families(
        dataset.app_names(),
        dataset.device_codes(),
        dataset.stop_words(),
        dataset.table("area_cache"),
    )
    row = {
        **{
            "adspacetype": 7,
            "adspacetypename": "banner",
            "appid": "video",
            "appname": "outdated",
        },
        **{
            "channelid": "9001",
            "client": 9,
            "networkmannername": "4G",
            "ispname": "4G",
        },
        **{"keywords": "abc|the|ab|abc", "provincename": "　", "cityname": "城"},
        **{"long": "112.5", "lat": "22.5"},
    }
    assert collect_tag_weights(spark, tag_families, row, row | {"imei": " "}) == {
        **{"LC07": 1, "LNbanner": 1, "APP澄屿视频": 1, "DV104": 1, "DV202": 2},
        **{"Kabc": 2, "ZC城": 1, "Pier": 2, "CN9001": 2},
    }


def test_generated_tags_match_family_prefixes(spark, awkward_folder):
    dataset = Dataset(spark, awkward_folder)
    lookup_tables = (
        dataset.app_names(),
        dataset.device_codes(),
        dataset.stop_words(),
        dataset.table("area_cache"),
    )
    families_by_name = {
        f.name: f
        for f in (
            *families.build_default_families(*lookup_tables),
            families.build_advertiser_family(),
        )
    }
    generated_tags = collect_sorted_rows(
        generate_tags(dataset.log(), list(families_by_name.values())).select(
            "family", "tag"
        )
    )
    assert {name for name, _ in generated_tags} == set(families_by_name)
    assert all(families_by_name[name].may_give([tag]) for name, tag in generated_tags)
    assert not families_by_name["keywords"].may_give(["APPvideo", "DV101"])


def test_slot_codes_are_zero_padded_without_truncation(spark):
    rows = [{"adspacetype": code} for code in (None, -1, 0, 9, 10, 123)]
    assert collect_tag_weights(spark, [families.AD_SLOT_FAMILY], *rows) == {
        "LC09": 1,
        "LC10": 1,
        "LC123": 1,
    }


def test_custom_family_applies_weights_lookups_and_exclusions(spark):
    makers_df = spark.createDataFrame(
        [("P1", ["Acme", "cheap"])], "key string, tags array<string>"
    )
    maker_family = TagFamily(
        "maker",
        [TagRule(F.array("device"), weight=F.col("pw"), key="device")],
        dictionary=materialize(makers_df),
        excluded=materialize(spark.createDataFrame([("CN1",)], "tag string")),
    )
    rows = [
        {"device": "P1", "pw": 3, "channelid": "1"},
        {"device": "P2", "pw": 2},
        {"device": "P3", "pw": None},
        {"device": "CN1", "pw": 50},
    ]
    tag_weights = collect_tag_weights(
        spark, [families.CHANNEL_FAMILY, maker_family], *rows
    )
    assert tag_weights == {"Acme": 3, "cheap": 3, "P2": 2, "CN1": 1}


def test_rejects_duplicate_family_names(spark):
    with pytest.raises(ValueError):
        compute_tag_weights(
            make_log_df(spark), [families.CHANNEL_FAMILY, families.CHANNEL_FAMILY]
        )


def test_rejects_audience_rule_with_only_exclusions():
    with pytest.raises(ValueError):
        AudienceRule(excluded=["DV102"])

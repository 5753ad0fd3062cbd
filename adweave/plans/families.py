"""Built-in tag families."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweave.functions.geohash import encode_cell_id, geohash_to_cell_id, cell_x, cell_y
from adweave.functions.numbers import null_to_zero
from adweave.functions.text import split_keywords, null_to_empty, add_prefix
from adweave.plans.areas import AREA_NAMES
from adweave.plans.tagging import TagFamily, TagRule

APP_PREFIX = "APP"

# Fallback keys in the device dictionary for an unmapped OS, network type and carrier.
OTHER_OS = "4"
OTHER_NETWORK = "NETWORKOTHER"
OTHER_CARRIER = "OPERATOROTHER"

_SLOT_CODE = (
    "IF(adspacetype > 0, concat(IF(adspacetype < 10, 'LC0', 'LC'), adspacetype), NULL)"
)

AD_SLOT_FAMILY = TagFamily(
    "ad_slot",
    [TagRule(f"array({_SLOT_CODE}, {add_prefix('LN', 'adspacetypename')})")],
    prefixes=("LC", "LN"),
)
"""Ad slot tags: ``LC<code>``, zero-padded to at least two digits, and ``LN<name>``."""

CHANNEL_FAMILY = TagFamily(
    "channel", [TagRule(f"array({add_prefix('CN', 'channelid')})")], prefixes=("CN",)
)
"""Channel tags: ``CN<channel ID>``."""

REGION_FAMILY = TagFamily(
    "region",
    [
        TagRule(
            f"array({add_prefix('ZP', 'provincename')}, {add_prefix('ZC', 'cityname')})"
        )
    ],
    prefixes=("ZP", "ZC"),
)
"""Region tags: ``ZP<province>`` and ``ZC<city>``."""


def build_app_family(app_names: DataFrame) -> TagFamily:
    """Build the ``APP<name>`` family, using the logged name for apps not in the dictionary."""

    def tags_expr(name_col: str) -> str:
        return f"array(concat('{APP_PREFIX}', nullif({name_col}, '')))"

    dictionary = app_names.selectExpr(
        "appid AS key", f"{tags_expr('app_name')} AS tags"
    )
    rule = TagRule(tags_expr("appname"), key=null_to_empty("appid"))
    return TagFamily("app", [rule], dictionary, prefixes=(APP_PREFIX,))


def build_device_family(device_codes: DataFrame) -> TagFamily:
    """Build the family that maps each row's OS, network type and carrier to dictionary codes."""
    lookup_keys = {
        OTHER_OS: f"string({null_to_zero('client')})",
        OTHER_NETWORK: null_to_empty("networkmannername"),
        OTHER_CARRIER: null_to_empty("ispname"),
    }
    fallbacks = dict(
        device_codes.filter(F.col("raw_value").isin(list(lookup_keys))).collect()
    )
    rules = [
        TagRule(F.array(F.lit(fallbacks.get(fallback_key))), key=key_expr)
        for fallback_key, key_expr in lookup_keys.items()
    ]
    dictionary = device_codes.selectExpr("raw_value AS key", "array(code) AS tags")
    return TagFamily("device", rules, dictionary)


def build_keyword_family(stop_words: DataFrame) -> TagFamily:
    """Build the ``K<keyword>`` family from content keywords, excluding stop words."""
    rule = TagRule(
        f"transform({split_keywords('keywords')}, word -> concat('K', word))"
    )
    excluded = stop_words.selectExpr("concat('K', word) AS tag")
    return TagFamily("keywords", [rule], excluded=excluded, prefixes=("K",))


def build_business_area_family(known_areas: DataFrame) -> TagFamily:
    """Build the family that looks up business area names by geohash cell in a stored table."""
    rule = TagRule("array()", key=encode_cell_id(cell_x("`long`"), cell_y("lat")))
    dictionary = known_areas.selectExpr(
        f"{geohash_to_cell_id('geohash')} AS key", f"{AREA_NAMES} AS tags"
    )
    return TagFamily("business_area", [rule], dictionary)


def build_default_families(
    app_names: DataFrame,
    device_codes: DataFrame,
    stop_words: DataFrame,
    known_areas: DataFrame | None = None,
) -> list[TagFamily]:
    """Build the six base families, plus the business area family if ``known_areas`` is given."""
    base_families = [
        AD_SLOT_FAMILY,
        build_app_family(app_names),
        CHANNEL_FAMILY,
        build_device_family(device_codes),
        build_keyword_family(stop_words),
        REGION_FAMILY,
    ]
    return (
        base_families
        if known_areas is None
        else [*base_families, build_business_area_family(known_areas)]
    )


def build_advertiser_family(click_weight: int = 5) -> TagFamily:
    """Build the ``ADV<advertiser ID>`` family from impressions and clicks. It is not included in
    the profiles and serves as an example of a family with custom weights."""
    tag_expr = (
        "IF(iseffective = 1 AND advertisersid > 0, concat('ADV', advertisersid), NULL)"
    )
    weight_expr = f"CASE requestmode WHEN 2 THEN 1 WHEN 3 THEN {click_weight} END"
    return TagFamily(
        "advertiser", [TagRule(f"array({tag_expr})", weight_expr)], prefixes=("ADV",)
    )

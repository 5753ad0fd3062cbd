"""Tests for geocoding uncached cells. The service is stubbed with responses read from file URLs."""

import json
import time

import pytest
from adweave.sources.geocoder import Geocoder
from tests.support import write_table, write_text

RESOLVED_CELL_CENTER = ("112.500172", "22.500086")
AREAS = {"addressComponent": {"businessAreas": [{"name": "市场"}]}}


@pytest.fixture
def service(tmp_path) -> str:
    body = json.dumps({"status": "1", "regeocode": AREAS}, ensure_ascii=False)
    write_text(tmp_path / "service" / ",".join(RESOLVED_CELL_CENTER), [body])
    return (tmp_path / "service").as_uri() + "/{long},{lat}"


def test_rate_limit_is_shared_across_callers(spark, service):
    positions_df = spark.createDataFrame(
        [RESOLVED_CELL_CENTER] * 6, "req_long string, req_lat string"
    )
    start = time.monotonic()
    responses = (
        Geocoder(service, callers=2, calls_per_second=3).ask(positions_df).collect()
    )
    assert time.monotonic() - start >= 2
    assert [json.loads(row.body)["regeocode"] for row in responses] == [AREAS] * 6


def test_url_requires_coordinate_placeholders():
    with pytest.raises(ValueError, match="long"):
        Geocoder("file:///answers")

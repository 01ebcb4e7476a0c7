import pytest

from starfold.operators import ingest
from starfold.sources.fetch import fetch_payloads
from starfold.sources.tables import SCHEMAS


def test_fetch_payloads_on_executors(spark):
    def fake_fetch(url):
        """A made-up API for the test: key 404 is missing, key 7 times out, others answer."""
        key = int(url.split("/")[-2])
        if key == 404:
            return 404, None, "not found"
        if key == 7:
            raise TimeoutError("timed out")
        return 200, '{"num": %d, "title": "t"}' % key, None

    urls = spark.createDataFrame([(1, k, f"https://x/{k}/info") for k in (1, 7, 404, 9)], "entity_id long, key long, url string")
    got = {r["key"]: r for r in fetch_payloads(urls, fake_fetch, partitions=2).collect()}
    assert got[1]["status"] == 200 and got[9]["body"].startswith('{"num": 9')
    assert got[404]["status"] == 404
    assert got[7]["status"] is None and got[7]["error"].startswith("TimeoutError")


def test_control_scan(spark):
    control = spark.createDataFrame([(1, "a", None, None, "e", 1), (2, "b", 5, None, "f", 0)], SCHEMAS["entity_control"])
    assert ingest.control_scan(control, [2]).first()["entity_name"] == "b"
    with pytest.raises(ValueError):
        ingest.control_scan(control, [3])

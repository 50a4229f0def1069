"""Splitting CSV lines and reading times, on lines made up for these tests."""

import pytest
from pyspark.sql import functions as F
from loglens.functions.times import parse_event_time
from loglens.operators.dns import dns_rcode_by_client


@pytest.mark.parametrize(
    "raw, year",
    [
        ("1772448300", "2026"),
        ("0001772448300", "2026"),
        ("1772448300000", "58136"),
        ("9999999999999999", None),
        ("99999999999999999999999", None),
    ],
)
def test_epoch_seconds(spark, raw, year):
    df = spark.createDataFrame([(raw,)], "raw string").select(parse_event_time(F.col("raw")).alias("ts"))
    got = df.select(F.date_format(F.col("ts").cast("timestamp"), "yyyy")).first()[0]
    assert (got and got.lstrip("+")) == year


def test_answer_rates(spark):
    rows = [("10.0.0.1", "NXDOMAIN"), ("10.0.0.1", "nxdomain"), ("10.0.0.1", "NOERROR"), ("10.0.0.1", None), (None, "SERVFAIL")]
    got = dns_rcode_by_client(spark.createDataFrame(rows, "src_ip string, rcode string")).collect()
    assert [tuple(r) for r in got] == [("10.0.0.1", 4, 2, 0, 50.0, 0.0)]

"""Metric text and timestamps as values and as JSON text."""

from __future__ import annotations

from pyspark.sql import functions as F

from audience_lake.functions.json import iso_timestamp, metric_number_json
from audience_lake.functions.numbers import decimal_text, metric_text_double


def test_only_decimal_notation_is_a_number(spark):
    texts = {"12": 12.0, "1e-05": 1e-05, "3.0": 3.0, ".5": 0.5, "12d": None, "1.5f": None, "0x1p3": None,
             "NaN": None, "Infinity": None, "": None, "1.2.3": None}
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r for r in frame.select("t", decimal_text(F.col("t")).alias("d"), metric_text_double(F.col("t")).alias("m"),
                                        metric_number_json(F.col("t")).alias("j")).collect()}
    assert {t: r.d for t, r in got.items()} == texts
    assert got["1.5f"].m is None and got["3.0"].m == 3.0
    assert got["1.5f"].j == "null" and got["12"].j == "12"


def test_iso_text_in_a_zone_that_repeats_an_hour(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.createDataFrame([(1762065000000000,), (1762068600000001,), (-1,)], "us long")
        got = [r[0] for r in times.select(iso_timestamp(F.timestamp_micros("us"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2025-11-02T06:30:00", "2025-11-02T07:30:00.000001", "1969-12-31T23:59:59.999999"]

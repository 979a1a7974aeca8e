"""Time expressions give the same answers whatever the session time zone."""

import pytest
from pyspark.sql import functions as F

from rankfold.functions.time import epoch_day, hour_label, label_is_valid, label_to_timestamp, yymmdd_to_date


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Seoul"])
def test_labels_and_days_ignore_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [("250309-02", "250309", 1741485600), ("250230-01", "250230", 0), ("250101-24", "991231", -1),
             ("2501-01-09", "25011", 86399)],
            "label string, day string, secs bigint")
        got = df.select(
            label_is_valid("label").alias("ok"), F.unix_seconds(label_to_timestamp("label")).alias("ts"),
            yymmdd_to_date("day").cast("string").alias("d"), epoch_day("secs").cast("string").alias("e"),
            hour_label(F.timestamp_seconds("secs")).alias("h")).collect()
        assert [tuple(r) for r in got] == [
            (True, 1741485600, "2025-03-09", "2025-03-09", "250309-02"),
            (False, None, None, "1970-01-01", "700101-00"),
            (False, None, "2099-12-31", "1969-12-31", "691231-23"),
            (False, None, None, "1970-01-01", "700101-23"),
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

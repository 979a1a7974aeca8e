"""Older per-district CSV exports of flattened rankings.

Each ``rank-export-<region>.csv`` holds many snapshots; the district lives only in
the file name and the snapshot hour in a ``yyMMdd-HH`` label column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfold.functions.time import label_to_timestamp

EXPORT_FILE = r"^rank-export-(.*)\.csv$"


def export_region(file_name: Column) -> Column:
    """The text between ``rank-export-`` and ``.csv``; NULL for other names."""
    return F.when(file_name.rlike(EXPORT_FILE), F.regexp_extract(file_name, EXPORT_FILE, 1))


def exports_to_listings(exports: DataFrame) -> DataFrame:
    """One listing row per export row, repeated rows kept; row_index is dropped."""
    return exports.select(
        export_region(F.col("file_name")).alias("region"),
        label_to_timestamp(F.col("snapshot_label")).alias("snapshot_ts"),
        F.col("rank").cast("int").alias("rank"),
        "shop_id",
        "name",
        "review_avg",
    )

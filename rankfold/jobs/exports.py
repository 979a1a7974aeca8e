"""Jobs over the older per-district CSV rank exports (``rank_exports``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rankfold.operators.sinks import read_csv, write_csv
from rankfold.plans import listings as lp
from rankfold.session import run_dir
from rankfold.sources import exports as src
from rankfold.sources import tables

SHOP_SUMMARY_SCHEMA = "region string, shop_id bigint, avg_review double, avg_rank double, appearances bigint"


def exports_to_listings(spark: SparkSession, root: str) -> DataFrame:
    return src.exports_to_listings(tables.rank_exports(spark, root))


def _top_shops(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return lp.top_shops(exports_to_listings(spark, root), k=k)


def top_shops(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Writes the shop summary table (CSV with a header) and returns it."""
    out = os.path.join(run_dir(spark, "top_shops"), "shop_summary")
    write_csv(_top_shops(spark, root, k), out)
    return read_csv(spark, out, SHOP_SUMMARY_SCHEMA)


def top_shops_by_rank(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return lp.top_shops_by_rank(exports_to_listings(spark, root), k=k)


def region_summary(spark: SparkSession, root: str) -> DataFrame:
    return lp.region_summary(_top_shops(spark, root))


def top_regions(spark: SparkSession, root: str, above: float = 4.73) -> DataFrame:
    return lp.top_regions(region_summary(spark, root), above=above)

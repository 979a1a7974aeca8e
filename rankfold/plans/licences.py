"""Listed shops against the city's licence records, matched by district and longest name.

A branch adds to the name under which its company holds the licence, so a licence fits a shop
if its name begins the shop's name.  Instead of comparing every shop with every licence of its
district, a shop's name is cut to the lengths that licence names there have, and each cut is
looked up with an equality join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def name_key(name: Column) -> Column:
    """The name in lower case without any white space, as names are compared."""
    return F.regexp_replace(F.lower(name), r"(?U)\s+", "")


def listed_shops(listings: DataFrame) -> DataFrame:
    """``region, shop_id, name``: each listed shop under its latest name, that of the best rank if an hour has several."""
    named = F.col("name").isNotNull()
    latest = F.max_by(F.when(named, F.col("name")), F.when(named, F.struct("snapshot_ts", -F.col("rank"))))
    return listings.where(F.col("shop_id").isNotNull()).groupBy("region", "shop_id").agg(latest.alias("name"))


def shop_licence_check(listings: DataFrame, licences: DataFrame) -> DataFrame:
    """Per listed shop, the licences of the longest licence name that its name begins with, and their statuses.

    ``licences`` holds one row per licence record: district, shop_name, status.
    """
    names = licences.select(F.col("district").alias("region"), name_key(F.col("shop_name")).alias("cut"), "status").where(F.col("cut") != "").groupBy(
        "region", "cut").agg(F.count("*").alias("licences"), F.array_sort(F.collect_set("status")).alias("statuses"))
    lengths = names.groupBy("region").agg(F.collect_set(F.length("cut")).alias("lengths"))
    shops = listed_shops(listings)
    cut = shops.join(lengths, "region").select("region", "shop_id", name_key(F.col("name")).alias("key"), F.explode("lengths").alias("length")).where(
        F.length("key") >= F.col("length")).withColumn("cut", F.substring("key", F.lit(1), F.col("length")))
    best = cut.join(names, ["region", "cut"]).groupBy("region", "shop_id").agg(
        F.max_by(F.struct("licences", "statuses"), "length").alias("best"))
    return shops.join(best, ["region", "shop_id"], "left").select(
        "region", "shop_id", "name", F.coalesce("best.licences", F.lit(0).cast("bigint")).alias("licences"),
        F.coalesce("best.statuses", F.array().cast("array<string>")).alias("statuses"))

"""Analytics over listing rows: (region, snapshot_ts, rank, shop_id, name, address,
review_avg), one row per shop per ranking snapshot.

No plan here partitions listing rows by region alone (there are only a few dozen
districts, so that would cap parallelism and let one busy district own a task).
Grouping keys always include the shop or snapshot, ranks per region go through
partial top-k, and per-region windows run only over small per-snapshot summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankfold.operators.aggregate import mean_of_means, two_level_distinct_count, weighted_quantiles
from rankfold.operators.topk import top_k, top_k_per_group


def with_shop(listings: DataFrame) -> DataFrame:
    return listings.where(F.col("shop_id").isNotNull())


# ---------------------------------------------------------------------------
# per-shop statistics and the top-shops summaries

def shop_stats(listings: DataFrame) -> DataFrame:
    """Per (region, shop_id): appearances, mean non-null review_avg, mean rank."""
    return listings.groupBy("region", "shop_id").agg(
        F.avg("review_avg").alias("avg_review"),
        F.avg("rank").alias("avg_rank"),
        F.count(F.lit(1)).alias("appearances"),
    )


def top_shops(listings: DataFrame, k: int = 100) -> DataFrame:
    """Each region's ``k`` shops listed most often (ties by shop_id)."""
    ranked = top_k_per_group(shop_stats(listings), ["region"], [F.desc("appearances"), F.asc("shop_id")], k)
    return ranked.select("region", "shop_id", "avg_review", "avg_rank", "appearances")


def top_shops_by_rank(listings: DataFrame, k: int = 100) -> DataFrame:
    """Each region's ``k`` shops with the lowest mean rank (ties: more appearances, shop_id)."""
    ranked = top_k_per_group(shop_stats(listings), ["region"],
                             [F.asc("avg_rank"), F.desc("appearances"), F.asc("shop_id")], k)
    return ranked.select("region", "shop_id", "avg_review", "avg_rank", "appearances")


def region_summary(shops: DataFrame) -> DataFrame:
    """Per region: unweighted means of the shops' mean score and mean rank, summed appearances."""
    return mean_of_means(shops, ["region"], {"avg_review": "avg_review", "avg_rank": "avg_rank"},
                         {"sum_count": "appearances"})


def top_regions(summary: DataFrame, above: float = 4.73) -> DataFrame:
    """Regions whose summary mean score is strictly above ``above``."""
    return summary.where(F.col("avg_review") > above)


# ---------------------------------------------------------------------------
# shop histories

def shop_ranks(listings: DataFrame) -> DataFrame:
    """Per (region, snapshot_ts, shop_id): the shop's best (smallest) rank there."""
    return with_shop(listings).groupBy("region", "snapshot_ts", "shop_id").agg(F.min("rank").alias("rank"))


def rank_changes(listings: DataFrame) -> DataFrame:
    """Each listed shop's rank change since its region's previous snapshot.

    ``listings`` must hold one row with NULL rank for every snapshot whose list is
    empty (``explode_listings(..., keep_empty=True)``), so a snapshot in which every
    shop vanished still counts as the previous one.  All three uses below read the
    same per-(region, snapshot, shop) aggregate, whose exchange Spark reuses; the lag
    window runs over one row per snapshot.
    """
    ranks = listings.groupBy("region", "snapshot_ts", "shop_id").agg(F.min("rank").alias("rank"))
    snaps = ranks.select("region", "snapshot_ts").distinct()
    prev = snaps.withColumn("prev_ts", F.lag("snapshot_ts").over(
        Window.partitionBy("region").orderBy("snapshot_ts")))
    listed = ranks.where(F.col("shop_id").isNotNull())
    current = listed.join(prev, ["region", "snapshot_ts"])
    before = listed.select("region", F.col("snapshot_ts").alias("prev_ts"), "shop_id",
                           F.col("rank").alias("prev_rank"))
    joined = current.join(before, ["region", "prev_ts", "shop_id"], "left")
    return joined.select("region", "snapshot_ts", "shop_id", "rank", "prev_rank",
                         (F.col("prev_rank") - F.col("rank")).cast("int").alias("delta"))


def rank_exits(listings: DataFrame) -> DataFrame:
    """Shops listed in a region's previous snapshot but not in the current one.

    Same input convention as ``rank_changes`` (empty snapshots present as one row
    with NULL rank).  The previous snapshot's shops are re-keyed to the snapshot
    that follows it and anti-joined with the shops listed there; one row per
    (region, snapshot_ts, shop_id) with ``last_rank``, the shop's best rank in the
    previous snapshot.
    """
    ranks = listings.groupBy("region", "snapshot_ts", "shop_id").agg(F.min("rank").alias("rank"))
    snaps = ranks.select("region", "snapshot_ts").distinct()
    following = (snaps.withColumn("next_ts", F.lead("snapshot_ts").over(
        Window.partitionBy("region").orderBy("snapshot_ts"))).where(F.col("next_ts").isNotNull()))
    listed = ranks.where(F.col("shop_id").isNotNull())
    before = (listed.join(following, ["region", "snapshot_ts"])
              .select("region", F.col("next_ts").alias("snapshot_ts"), "shop_id", F.col("rank").alias("last_rank"),
                      F.col("snapshot_ts").alias("prev_ts")))
    return (before.join(listed.select("region", "snapshot_ts", "shop_id"), ["region", "snapshot_ts", "shop_id"],
                        "left_anti")
            .select("region", "snapshot_ts", "shop_id", "prev_ts", "last_rank"))


def shop_review_trend(listings: DataFrame) -> DataFrame:
    """Per (region, shop): first and latest listed review score and their change.

    Only rows with a review score count.  Within a snapshot the shop's best-ranked
    row speaks for it.  ``max_by``/``min_by`` are partial aggregates, so a shop
    listed in every snapshot costs one row per task.
    """
    rated = with_shop(listings).where(F.col("review_avg").isNotNull())
    first = F.struct("snapshot_ts", "rank")
    latest = F.struct("snapshot_ts", (-F.col("rank")).alias("neg_rank"))
    agg = rated.groupBy("region", "shop_id").agg(
        F.min("snapshot_ts").alias("first_seen"),
        F.min_by("review_avg", first).alias("first_review"),
        F.max("snapshot_ts").alias("last_seen"),
        F.max_by("review_avg", latest).alias("last_review"),
    )
    return agg.withColumn("change", F.col("last_review") - F.col("first_review"))


def shop_first_last_seen(listings: DataFrame) -> DataFrame:
    """Per (region, shop): first and last snapshot, distinct snapshots, best rank."""
    return two_level_distinct_count(
        with_shop(listings), ["region", "shop_id"], "snapshot_ts",
        inner_aggs=[F.min("rank").alias("r")],
        outer_aggs=[F.min("snapshot_ts").alias("first_seen"), F.max("snapshot_ts").alias("last_seen"),
                    F.count(F.lit(1)).alias("snapshots"), F.min("r").alias("best_rank")],
    )


def multi_region_shops(listings: DataFrame) -> DataFrame:
    """Shops listed in two or more regions, with the region names sorted by code point."""
    pairs = with_shop(listings).select("shop_id", "region").distinct()
    return (pairs.groupBy("shop_id")
            .agg(F.count(F.lit(1)).alias("regions"), F.array_sort(F.collect_list("region")).alias("region_list"))
            .where(F.col("regions") >= 2))


def daily_region_scores(listings: DataFrame) -> DataFrame:
    """Per (region, UTC day): listing rows, distinct shops, mean non-null review."""
    dated = listings.withColumn("day", F.date_from_unix_date(
        F.floor(F.unix_seconds("snapshot_ts") / F.lit(86400)).cast("int")))
    return two_level_distinct_count(
        dated, ["region", "day"], "shop_id",
        inner_aggs=[F.count(F.lit(1)).alias("n"), F.sum("review_avg").alias("s"),
                    F.count("review_avg").alias("c")],
        outer_aggs=[F.sum("n").alias("listings"), F.count("shop_id").alias("shops"),
                    (F.sum("s") / F.sum("c")).alias("avg_review")],
    )


def consensus_region_ranking(listings: DataFrame, k: int = 20, depth: int = 80) -> DataFrame:
    """Per region, the ``k`` shops with the most positional points over all snapshots.

    In each snapshot a shop earns ``depth + 1 - r`` points for its best rank r
    (nothing beyond ``depth``).
    """
    points = shop_ranks(listings).select(
        "region", "shop_id",
        F.when(F.col("rank") <= depth, F.lit(depth + 1) - F.col("rank")).otherwise(0).alias("p"))
    totals = points.groupBy("region", "shop_id").agg(F.sum("p").cast("bigint").alias("points"))
    ranked = top_k_per_group(totals, ["region"], [F.desc("points"), F.asc("shop_id")], k, position="position")
    return ranked.select("region", "position", "shop_id", "points")


def listed_shop_ids(listings: DataFrame) -> DataFrame:
    """Distinct shops per snapshot, null ids skipped."""
    return with_shop(listings).select("region", "snapshot_ts", "shop_id").distinct()


def value_counts(listings: DataFrame, column: str) -> DataFrame:
    """How often each non-null value of ``column`` is listed per region, most frequent first."""
    return (listings.where(F.col(column).isNotNull())
            .groupBy("region", column).agg(F.count(F.lit(1)).alias("listings"))
            .orderBy("region", F.desc("listings"), F.asc(column)))


def distinct_shop_names(listings: DataFrame) -> DataFrame:
    """Distinct names per region numbered in order of first appearance (snapshot, rank).

    The numbering never sorts a whole region in one task: names are numbered within
    (region, UTC day of first appearance) -- at most one list length per snapshot of
    that day -- and each day is offset by the names first seen on earlier days, from
    a table with one row per (region, day).
    """
    first = (listings.where(F.col("name").isNotNull())
             .groupBy("region", "name")
             .agg(F.min(F.struct("snapshot_ts", "rank")).alias("f"))
             .select("region", "name", F.col("f.snapshot_ts").alias("first_seen"),
                     F.col("f.rank").alias("first_rank"))
             .withColumn("day", F.floor(F.unix_seconds("first_seen") / F.lit(86400))))
    per_day = first.groupBy("region", "day").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("region").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    within = Window.partitionBy("region", "day").orderBy("first_seen", "first_rank", "name")
    return (first.withColumn("pos", F.row_number().over(within))
            .join(offsets, ["region", "day"])
            .select("region", "name", "first_seen", "first_rank",
                    (F.col("offset") + F.col("pos")).cast("bigint").alias("ordinal")))


# ---------------------------------------------------------------------------
# approximate statistics

def approx_top_shops(listings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` shops listed most often across all regions and snapshots.

    Counting per shop is a partial aggregate, so the counts are exact at no extra cost.
    """
    counts = with_shop(listings).groupBy("shop_id").agg(F.count(F.lit(1)).cast("double").alias("listings"))
    return top_k(counts, [F.desc("listings"), F.asc("shop_id")], k)


def approx_distinct_shops_per_region(listings: DataFrame, rsd: float = 0.01) -> DataFrame:
    return listings.groupBy("region").agg(F.approx_count_distinct("shop_id", rsd).cast("double").alias("shops"))


def approx_median_review_by_region(listings: DataFrame) -> DataFrame:
    """Median listed review score per region, from counts per (region, score)."""
    per_value = (listings.where(F.col("review_avg").isNotNull())
                 .groupBy("region", "review_avg").agg(F.count(F.lit(1)).alias("n")))
    return weighted_quantiles(per_value, ["region"], "review_avg", "n", {"median": 0.5})


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``rank_payloads`` and ``districts``, through the
# flattened listing rows.

def _over_listings(query: str) -> str:
    from rankfold.sources.payloads import FLATTEN_SNAPSHOTS_SQL

    return f"WITH listings AS ({FLATTEN_SNAPSHOTS_SQL})\n{query}"


LISTED_SHOP_IDS_SQL = _over_listings(
    "SELECT DISTINCT region, snapshot_ts, shop_id FROM listings WHERE shop_id IS NOT NULL")

SHOP_NAME_COUNTS_SQL = _over_listings(
    "SELECT region, name, count(*) AS listings FROM listings WHERE name IS NOT NULL GROUP BY 1, 2")

ADDRESS_COUNTS_SQL = _over_listings(
    "SELECT region, address, count(*) AS listings FROM listings WHERE address IS NOT NULL GROUP BY 1, 2")

MULTI_REGION_SHOPS_SQL = _over_listings("""
SELECT shop_id, count(DISTINCT region) AS regions, list_sort(list(DISTINCT region)) AS region_list
FROM listings WHERE shop_id IS NOT NULL GROUP BY shop_id HAVING count(DISTINCT region) >= 2
""")

DAILY_REGION_SCORES_SQL = _over_listings("""
SELECT region, CAST(snapshot_ts AS DATE) AS day, count(*) AS listings, count(DISTINCT shop_id) AS shops,
       avg(review_avg) AS avg_review
FROM listings GROUP BY 1, 2
""")

SHOP_FIRST_LAST_SEEN_SQL = _over_listings("""
SELECT region, shop_id, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
       count(DISTINCT snapshot_ts) AS snapshots, min(rank) AS best_rank
FROM listings WHERE shop_id IS NOT NULL GROUP BY 1, 2
""")

CONSENSUS_REGION_RANKING_SQL = _over_listings("""
, best AS (SELECT region, snapshot_ts, shop_id, min(rank) AS r FROM listings WHERE shop_id IS NOT NULL GROUP BY 1, 2, 3)
, pts AS (SELECT region, shop_id, CAST(sum(CASE WHEN r <= 80 THEN 81 - r ELSE 0 END) AS BIGINT) AS points
          FROM best GROUP BY 1, 2)
SELECT region, CAST(position AS INTEGER) AS position, shop_id, points FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY points DESC, shop_id) AS position FROM pts)
WHERE position <= 20
""")

DISTINCT_SHOP_NAMES_SQL = _over_listings("""
, firsts AS (
  SELECT region, name, snapshot_ts AS first_seen, rank AS first_rank FROM listings WHERE name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY region, name ORDER BY snapshot_ts, rank) = 1)
SELECT region, name, first_seen, first_rank,
       row_number() OVER (PARTITION BY region ORDER BY first_seen, first_rank, name) AS ordinal
FROM firsts
""")

REGION_LISTINGS_SQL = _over_listings(
    "SELECT * FROM listings WHERE region = (SELECT region FROM districts WHERE region_code = 3100)")

PAYLOAD_REGION_SUMMARY_SQL = _over_listings("""
, stats AS (SELECT region, shop_id, count(*) AS appearances, avg(review_avg) AS avg_review, avg(rank) AS avg_rank
            FROM listings WHERE shop_id IS NOT NULL GROUP BY 1, 2)
, kept AS (SELECT * FROM stats
           QUALIFY row_number() OVER (PARTITION BY region ORDER BY appearances DESC, shop_id) <= 100)
SELECT region, avg(avg_review) AS avg_review, avg(avg_rank) AS avg_rank, CAST(sum(appearances) AS BIGINT) AS sum_count
FROM kept GROUP BY region
""")

def _rank_changes_sql() -> str:
    from rankfold.sources.payloads import KNOWN_SNAPSHOTS_SQL

    return _over_listings(f"""
, snaps AS (
  SELECT region, snapshot_ts, lag(snapshot_ts) OVER (PARTITION BY region ORDER BY snapshot_ts) AS prev_ts
  FROM (SELECT DISTINCT region, snapshot_ts FROM ({KNOWN_SNAPSHOTS_SQL})))
, ranks AS (SELECT region, snapshot_ts, shop_id, min(rank) AS rank FROM listings WHERE shop_id IS NOT NULL
            GROUP BY 1, 2, 3)
SELECT r.region, r.snapshot_ts, r.shop_id, r.rank, p.rank AS prev_rank, p.rank - r.rank AS delta
FROM ranks r JOIN snaps s USING (region, snapshot_ts)
LEFT JOIN ranks p ON p.region = r.region AND p.snapshot_ts = s.prev_ts AND p.shop_id = r.shop_id
""")


RANK_CHANGES_SQL = _rank_changes_sql()


# Reference SQL (DuckDB) over ``rank_exports``.

EXPORT_LISTINGS_SQL = r"""
SELECT CASE WHEN regexp_matches(file_name, '^rank-export-(.*)\.csv$')
            THEN regexp_extract(file_name, '^rank-export-(.*)\.csv$', 1) END AS region,
       CASE WHEN regexp_matches(snapshot_label, '^[0-9]{6}-[0-9]{2}$')
            THEN CAST(try_strptime('20' || snapshot_label, '%Y%m%d-%H') AS TIMESTAMP) END AS snapshot_ts,
       rank, shop_id, name, review_avg
FROM rank_exports
"""

_EXPORT_SHOP_STATS = f"""
SELECT region, shop_id, avg(review_avg) AS avg_review, avg(rank) AS avg_rank, count(*) AS appearances
FROM ({EXPORT_LISTINGS_SQL}) GROUP BY region, shop_id
"""

TOP_SHOPS_SQL = f"""
SELECT region, shop_id, avg_review, avg_rank, appearances FROM ({_EXPORT_SHOP_STATS})
QUALIFY row_number() OVER (PARTITION BY region ORDER BY appearances DESC, shop_id) <= 100
"""

TOP_SHOPS_BY_RANK_SQL = f"""
SELECT region, shop_id, avg_review, avg_rank, appearances FROM ({_EXPORT_SHOP_STATS})
QUALIFY row_number() OVER (PARTITION BY region ORDER BY avg_rank, appearances DESC, shop_id) <= 100
"""

REGION_SUMMARY_SQL = f"""
SELECT region, avg(avg_review) AS avg_review, avg(avg_rank) AS avg_rank, CAST(sum(appearances) AS BIGINT) AS sum_count
FROM ({TOP_SHOPS_SQL}) GROUP BY region
"""

TOP_REGIONS_SQL = f"SELECT * FROM ({REGION_SUMMARY_SQL}) WHERE avg_review > 4.73"


def _exits_sql() -> str:
    from rankfold.sources.payloads import KNOWN_SNAPSHOTS_SQL

    return _over_listings(f"""
, snaps AS (
  SELECT region, snapshot_ts, lead(snapshot_ts) OVER (PARTITION BY region ORDER BY snapshot_ts) AS next_ts
  FROM (SELECT DISTINCT region, snapshot_ts FROM ({KNOWN_SNAPSHOTS_SQL})))
, ranks AS (SELECT region, snapshot_ts, shop_id, min(rank) AS rank FROM listings WHERE shop_id IS NOT NULL
            GROUP BY 1, 2, 3)
SELECT s.region, s.next_ts AS snapshot_ts, r.shop_id, r.snapshot_ts AS prev_ts, r.rank AS last_rank
FROM ranks r JOIN snaps s USING (region, snapshot_ts)
WHERE s.next_ts IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ranks c WHERE c.region = s.region AND c.snapshot_ts = s.next_ts
                  AND c.shop_id = r.shop_id)
""")


RANK_EXITS_SQL = _exits_sql()

SHOP_REVIEW_TREND_SQL = _over_listings("""
, rated AS (SELECT * FROM listings WHERE shop_id IS NOT NULL AND review_avg IS NOT NULL)
SELECT region, shop_id, min(snapshot_ts) AS first_seen, arg_min(review_avg, (snapshot_ts, rank)) AS first_review,
       max(snapshot_ts) AS last_seen, arg_max(review_avg, (snapshot_ts, -rank)) AS last_review,
       arg_max(review_avg, (snapshot_ts, -rank)) - arg_min(review_avg, (snapshot_ts, rank)) AS change
FROM rated GROUP BY region, shop_id
""")

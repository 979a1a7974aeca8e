"""Mixing sources to target weights along a training curriculum.

A *schedule* gives each source a weight that changes over training time, 0 to 1, as
straight lines between knots.  Its integral is the source's share of the word budget.
The words a source has supplied by time ``t`` follow the same integral, so inverting it
turns "the n-th word of this source" into a training position.  Documents of a source
are dealt in a fixed pseudo-random order, over again if the budget asks for more words
than there are, and all sources are then sorted together by position.

No window holds a whole source: running word counts are summed over blocks of a hash
first and then within each block, so a source of any size is spread over many tasks.

Defined results: a null text has size 0 and is never taken; a null source is a source of
its own, last in order; repeated rows count as separate documents; an empty table gives
an empty mix.  Columns of ``docs`` other than those named are carried along untouched by
``arrange`` and may have any name that does not start with ``mix_``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Hash blocks per source for the running word counts.
BLOCKS = 4096
Knots = Sequence[tuple[float, float]]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def segments(knots: Knots) -> Column:
    """A schedule as an array of line segments with the area before each one."""
    rows, area = [], 0.0
    for (t0, w0), (t1, w1) in zip(knots, knots[1:]):
        rows.append(F.struct(*(F.lit(float(v)).alias(n) for n, v in zip(("t0", "t1", "w0", "w1", "area"), (t0, t1, w0, w1, area)))))
        area += (t1 - t0) * (w0 + w1) / 2
    return F.array(*rows)


def total(knots: Knots) -> float:
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(knots, knots[1:]))


def targets(docs: DataFrame, schedules: Sequence[Knots], share: float, most: float) -> DataFrame:
    """Per source: its words, its target and its schedule.

    Sources in code-point order take the ``schedules`` in turn.  Together they get
    ``share`` times all words, by weight; none gets more than ``most`` times its own, and
    what is cut off goes to the others by weight.  With sources sorted by the level at
    which they fill up, the common level is fixed by the first source that doesn't.
    """
    sources = docs.groupBy("source").agg(F.sum("mix_size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(schedules)
    weight = F.element_at(F.array(*(F.lit(total(k)) for k in schedules)), F.col("turn") + 1)
    up_to = Window.orderBy("full_at", "source").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy(F.lit(1))
    level = (F.sum("source_size").over(everything) * share - F.sum(F.col("source_size") * most).over(up_to) + F.col("source_size") * most) / (
        F.sum("weight").over(everything) - F.sum("weight").over(up_to) + F.col("weight"))
    return (
        sources.withColumn("turn", turn).withColumn("weight", weight)
        .withColumn("full_at", F.col("source_size") * most / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.min_by("level", F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", -F.col("level")))).over(everything))
        .select("source", "source_size",
                F.least(F.col("source_size") * F.lit(float(most)), F.coalesce(F.col("level") * F.col("weight"), F.lit(float("inf")))).alias("target"),
                "weight", F.element_at(F.array(*map(segments, schedules)), F.col("turn") + 1).alias("schedule"))
    )


def position(done: Column, schedule: Column) -> Column:
    """The time by which the schedule's integral reaches ``done``."""
    part = F.element_at(F.filter(schedule, lambda s: s["area"] <= done), -1)
    rise = (part["w1"] - part["w0"]) / (part["t1"] - part["t0"])
    rest = done - part["area"]
    root = F.sqrt(F.greatest(part["w0"] * part["w0"] + 2 * rise * rest, F.lit(0.0)))
    return part["t0"] + F.when(rest <= 0, F.lit(0.0)).otherwise(2 * rest / (part["w0"] + root))


def plan(docs: DataFrame, schedules: Sequence[Knots], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``docs`` with ``mix_size``, ``mix_source_size``, ``mix_target``, ``mix_taken`` (words taken,
    repeats counted) and ``mix_positions`` (the training time of each pass over the document).

    Only the last document of a pass can be cut, so a source's taken words equal its
    rounded target.
    """
    sized = docs.withColumn("mix_size", word_count(F.col("text")))
    per_source = targets(sized.select("source", "mix_size"), schedules, share, most).select(
        F.col("source").alias("mix_source"), F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target"),
        F.col("weight").alias("mix_weight"), F.col("schedule").alias("mix_schedule"))
    dealt = sized.withColumn("mix_order", F.xxhash64("doc_id", "text")).withColumn("mix_block", F.pmod("mix_order", F.lit(BLOCKS)))
    blocks = dealt.groupBy(F.col("source").alias("mix_s"), F.col("mix_block").alias("mix_b")).agg(F.sum("mix_size").alias("mix_words"))
    before = Window.partitionBy("mix_s").orderBy("mix_b").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("mix_s", "mix_b", F.coalesce(F.sum("mix_words").over(before), F.lit(0)).alias("mix_before"))
    blocks = blocks.join(per_source, F.col("mix_s").eqNullSafe(F.col("mix_source"))).drop("mix_source")
    within = Window.partitionBy("source", "mix_block").orderBy("mix_order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("mix_within", F.sum("mix_size").over(within) - F.col("mix_size")).join(
        blocks, F.col("source").eqNullSafe(F.col("mix_s")) & (F.col("mix_block") == F.col("mix_b")))
    start = F.col("mix_before") + F.col("mix_within")
    budget = F.round("mix_target").cast("long")
    passes = F.transform(F.sequence(F.lit(0), F.lit(-int(-most // 1) - 1)), lambda n: start + n * F.col("mix_source_size"))
    begun = F.filter(passes, lambda at: (at < budget) & (F.col("mix_size") > 0))
    taken = F.aggregate(begun, F.lit(0).cast("long"), lambda sum_, at: sum_ + F.least(F.col("mix_size"), budget - at))
    return placed.withColumn("mix_taken", taken).withColumn(
        "mix_positions", F.transform(begun, lambda at: position(at / F.col("mix_target") * F.col("mix_weight"), F.col("mix_schedule")))
    ).select(*docs.columns, "mix_size", "mix_source_size", "mix_target", "mix_taken", "mix_positions")


def arrange(docs: DataFrame, schedules: Sequence[Knots], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mix itself: a row for each pass over a document, range-sorted by training position."""
    planned = plan(docs, schedules, share, most)
    return planned.withColumn("mix_position", F.explode("mix_positions")).orderBy("mix_position", "doc_id").select(*docs.columns)

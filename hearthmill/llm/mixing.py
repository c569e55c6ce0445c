"""Mix sources according to target weights that vary over training. Only built-in functions are used.

A *schedule* gives a source's weight at evenly spaced points from the start of training to the end, with linear
interpolation between them. Its integral is the source's overall weight, which determines its target word count,
and its integral up to a given time determines how much of that target should have been read by then. A source's
documents are put in a deterministic random order, which repeats each epoch. Each document is scheduled for the
time at which the source's cumulative target reaches the document's midpoint.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthmill.distributed.ordering import numbered
from hearthmill.distributed.sampling import draw
from hearthmill.errors import InputError
from hearthmill.functions.literals import complex_literal
from hearthmill.llm.frames import (
    bind_once,
    null_to_empty,
    pack_columns,
    stored,
    unpack_columns,
)


def word_count(text: str) -> Column:
    return F.regexp_count(null_to_empty(text), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "bigint"
    )


def assign_schedules_round_robin(
    documents: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the distinct sources, sorted by code point with nulls last."""
    sources = numbered(
        documents.select("source").distinct(),
        [F.asc_nulls_last("source")],
        "turn",
        start=0,
    )
    schedule_array = complex_literal(schedules, "array<array<double>>")
    return sources.select(
        "source",
        schedule_array[(F.col("turn") % len(schedules)).cast("int")].alias("schedule"),
    )


def plan_mix(
    documents: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    keep: Sequence[str] = ("*",),
) -> DataFrame:
    """Plan the training mix, adding `size` (in words), `source_size`, `target`, `positions` and `taken` to each document.

    `schedules` has one row per `source` with its `schedule`. A total of `budget` times the corpus word count is
    split by weight into per-source targets. Each target is capped at `max_epochs` times the source's size, and the
    excess is redistributed to the other sources by weight. `positions` holds the training offset, in words, of each
    occurrence of the document, and `taken` is the total number of words those occurrences contribute. Documents are
    never split, so a source misses its target by at most half a document. Only the input columns listed in `keep`
    are shuffled and returned.

    Null is treated as a regular source. Documents with no words, or whose source has no schedule, are never sampled.
    Duplicate rows count as separate documents. The result is independent of partitioning and row order.
    The added columns replace existing columns with the same name, and empty input produces empty output.
    """
    num_buckets = 4 * int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # The struct makes the key null-safe. Range-bucketing the random sort key spreads a skewed source across tasks.
    packed_df = pack_columns(
        documents,
        keep,
        key=F.struct("source"),
        size=word_count("text"),
        lot=draw("mix", "doc_id", "text"),
    )
    packed_df = packed_df.withColumn("bucket", F.floor(F.col("lot") * num_buckets))
    bucket_sizes = stored(
        packed_df.groupBy("key", "bucket").agg(F.sum("size").alias("size")),
        "queue-buckets",
    )
    sources = _compute_source_targets(bucket_sizes, schedules, budget, max_epochs)

    def sum_preceding_words(partition_by: Sequence[str], order_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("size").over(window) - F.col("size")

    bucket_starts = bucket_sizes.select(
        "key", "bucket", sum_preceding_words(["key"], "bucket").alias("bucket_start")
    )
    midpoint_df = packed_df.join(
        bucket_starts.join(sources, "key").hint("shuffle_hash"), ["key", "bucket"]
    ).withColumn(
        "middle",
        F.col("bucket_start")
        + sum_preceding_words(["key", "bucket"], "lot")
        + F.col("size") / 2,
    )
    epoch_midpoints = F.array(
        *[F.col("middle") + epoch * F.col("source_size") for epoch in range(max_epochs)]
    )
    selected_midpoints = F.filter(
        epoch_midpoints,
        lambda midpoint: (midpoint < F.col("target")) & (F.col("size") > 0),
    )
    combined_schedule = _combine_schedules(sources)

    def to_training_position(midpoint: Column) -> Column:
        time = bind_once(
            midpoint / F.col("target") * F.col("weight"), _invert_schedule_integral
        )
        return bind_once(
            time, lambda t: _integrate_schedule(combined_schedule, t)
        ).cast("bigint")

    plan = midpoint_df.withColumns(
        {
            "positions": F.transform(selected_midpoints, to_training_position),
            "taken": F.size(selected_midpoints) * F.col("size"),
        }
    )
    return unpack_columns(
        plan,
        {
            name: F.col(name)
            for name in ("size", "source_size", "target", "positions", "taken")
        },
    )


def expand_to_training_order(plan: DataFrame) -> DataFrame:
    """Explode the output of `plan_mix` into one row per document occurrence, globally sorted by `position`."""
    return plan.withColumn("position", F.explode("positions")).orderBy(
        "position", "source", "doc_id"
    )


def _compute_source_targets(
    bucket_sizes: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return one row per source with its schedule, cumulative integral at each schedule point, weight and target."""
    if budget < 0 or max_epochs < 1:
        raise InputError(
            "The budget cannot be negative, and there must be at least one epoch."
        )
    keyed_schedules = schedules.select(
        F.struct("source").alias("key"), F.col("schedule").cast("array<double>")
    )
    all_valid = F.expr(
        "bool_and(coalesce(size(schedule) > 1 AND forall(schedule, weight -> weight >= 0), false))"
    )
    is_consistent = (F.countDistinct(F.size("schedule")) == 1) & (
        F.countDistinct("key") == F.count("*")
    )
    if keyed_schedules.agg(~(all_valid & is_consistent) & (F.count("*") > 0)).first()[
        0
    ]:
        raise InputError(
            "A source needs one schedule, of two or more weights from 0 up, as long as all others."
        )

    integrals = F.transform(
        "schedule", lambda _, time: _integrate_schedule(F.col("schedule"), time)
    )
    sources = stored(
        bucket_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(keyed_schedules, "key", "left")
        .withColumn("integrals", integrals)
        .withColumn("weight", F.coalesce(F.element_at("integrals", -1), F.lit(0.0))),
        "sources",
    )
    cap = max_epochs * F.col("source_size").cast("double")
    scale = 0.0
    while True:
        is_capped = cap <= scale * F.col("weight")
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", F.least(cap, scale * F.col("weight")))
        scale = next_scale


def _combine_schedules(sources: DataFrame) -> Column:
    """Sum the sources' schedules, scaled to words, into one schedule whose integral is the training position."""
    points = sources.filter("target > 0").select(
        "target", "weight", F.posexplode("schedule").alias("moment", "share")
    )
    # Sum as decimals so that the result does not depend on aggregation order.
    word_rate = F.sum(F.expr("CAST(target * share / weight AS decimal(28, 6))")).cast(
        "double"
    )
    return complex_literal(
        [rate for _, rate in sorted(points.groupBy("moment").agg(word_rate).collect())],
        "array<double>",
    )


def _integrate_schedule(schedule: Column, time: Column) -> Column:
    """Integrate a piecewise linear schedule from 0 to `time`, which is measured in schedule steps."""
    step = F.least(F.floor(time), F.size(schedule) - 2).cast("int")
    start = F.get(schedule, step)
    end = F.get(schedule, step + 1)
    fraction = time - step
    prefix_sum = F.aggregate(
        F.slice(schedule, 1, step + 1), F.lit(0.0), lambda acc, weight: acc + weight
    )
    return (
        prefix_sum
        - (F.get(schedule, 0) + start) / 2
        + fraction * (start + (end - start) * fraction / 2)
    )


def _invert_schedule_integral(area: Column) -> Column:
    """Return the earliest time at which the integral of the row's schedule reaches `area`, by solving a quadratic."""

    def solve_within_step(step: Column) -> Column:
        start = F.col("schedule")[step]
        end = F.col("schedule")[step + 1]
        remaining_area = area - F.col("integrals")[step]
        return step + 2 * remaining_area / (
            start
            + F.sqrt(
                F.greatest(
                    start * start + 2 * (end - start) * remaining_area, F.lit(0.0)
                )
            )
        )

    return bind_once(
        F.size(F.filter("integrals", lambda integral: integral < area)) - 1,
        solve_within_step,
    )

"""Approximate aggregations that merge fixed-size sketches instead of shuffling rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    trunc,
    when,
    xxhash64,
)

from wattloom.functions.evaluation import evaluate_once
from wattloom.functions.times import utc_date
from wattloom.operators.messages import sender, split_fields
from wattloom.operators.reshape import meter_values

# A sketch of 2^14 registers has a standard error below 1 percent.
_HLL_BITS = 14


def meter_quantiles(readings: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate per-meter `p50`, `p95` and `p99` as observed values (rank error <= n / accuracy)."""
    quantiles = percentile_approx("wh", [0.5, 0.95, 0.99], accuracy)
    return (
        meter_values(readings)
        .groupBy("building_id", "meter")
        .agg(count("*").alias("n_values"), quantiles.alias("q"))
        .selectExpr(
            "building_id",
            "meter",
            "n_values",
            "q[0] AS p50",
            "q[1] AS p95",
            "q[2] AS p99",
        )
    )


def active_meters(readings: DataFrame) -> DataFrame:
    """Estimate the number of distinct buildings and meters reporting a value per day and week.

    Weekly counts come from unions of the daily HyperLogLog sketches, so the history is read once.
    """
    daily_sketches = (
        meter_values(readings.withColumn("day", utc_date("reading_ts")))
        .groupBy("day")
        .agg(
            count("*").alias("n_values"),
            hll_sketch_agg("building_id", _HLL_BITS).alias("buildings"),
            hll_sketch_agg(xxhash64("building_id", "meter"), _HLL_BITS).alias("meters"),
        )
    )
    periods = create_map(lit("day"), col("day"), lit("week"), trunc("day", "week"))
    return (
        daily_sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_values").alias("n_values"),
            hll_sketch_estimate(hll_union_agg("buildings")).alias("approx_buildings"),
            hll_sketch_estimate(hll_union_agg("meters")).alias("approx_meters"),
        )
    )


def chatty_senders(messages: DataFrame, k: int = 100) -> DataFrame:
    """Find heavy hitters: senders of at least `1 / k` of all messages that have a sender.

    A frequent-items sketch yields at most `2 * k` candidates with no false negatives. A second
    scan counts just those, so shuffle size does not grow with the number of senders.
    """
    senders = (
        split_fields(messages).select(evaluate_once(building_id=sender())).dropna()
    )
    candidates = senders.freqItems(["building_id"], support=0.5 / k).first()[0]
    candidate_id = when(col("building_id").isin(candidates), col("building_id")).alias(
        "building_id"
    )
    counts = senders.groupBy(candidate_id).agg(count("*").alias("approx_messages"))
    # `counts` has one row per candidate, plus one for all other senders combined.
    summary = counts.agg(
        collect_list(struct("building_id", "approx_messages")).alias("senders"),
        F.sum("approx_messages").alias("total_messages"),
    )
    return summary.select(inline("senders"), "total_messages").filter(
        isnotnull("building_id") & (col("approx_messages") * k >= col("total_messages"))
    )

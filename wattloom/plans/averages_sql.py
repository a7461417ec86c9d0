"""DuckDB reference queries for `wattloom.plans.averages`."""

from wattloom.plans.common_sql import (
    VALID_MEANS,
    TRUNCATED_VALUES,
    explode_windows,
    query,
    rounded_mean,
)

SLIDING_AVERAGE_BACKFILL = query(
    TRUNCATED_VALUES,
    f"""
    SELECT window_start, building_id, count(*) AS n_values, avg(whole) AS gen_mean,
        {rounded_mean("whole")} AS gen_avg,
        IF(2 * abs(sum(whole) % count(*)) = count(*), gen_avg - gen_avg % 2, gen_avg)
            AS gen_avg_half_even,
        (sign(sum(whole)) * (abs(sum(whole)) // count(*)))::BIGINT AS gen_avg_truncated
    FROM {explode_windows("whole_values", "reading_ts")} GROUP BY window_start, building_id
    """,
)

HOPPING_MEAN = query(
    TRUNCATED_VALUES,
    f"""
    SELECT window_start, building_id, window_start + INTERVAL 1 HOUR AS window_end,
        count(*) AS n_values, avg(whole) AS gen_mean
    FROM {explode_windows("whole_values", "reading_ts", 3600, 900)} GROUP BY ALL
    """,
)

STAMP_MEANS_WITH_EMIT_TIME = query(
    VALID_MEANS,
    """
    SELECT TIMESTAMPTZ '2024-11-07 00:00:00+00' AS emit_ts, building_id,
        trunc(gen_mean)::BIGINT AS gen_avg
    FROM means
    """,
)

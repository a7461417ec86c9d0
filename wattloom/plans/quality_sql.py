"""DuckDB SQL equivalents of the `wattloom.plans.quality` queries."""

from wattloom.plans.common_sql import (
    FINITE_GEN,
    SLOT_LOADS,
    VALID_MESSAGES,
    TRUNCATED_VALUES,
    explode_windows,
    query,
    rounded_mean,
)

_ADJACENT_SLOTS = """
    neighbours AS (
        SELECT *, lead(slot_start) OVER in_time AS next_start,
            lead(load_wh) OVER in_time AS next_wh,
            (epoch_us(next_start) - epoch_us(slot_start)) // 900000000 - 1 AS n_missing
        FROM loads WINDOW in_time AS (PARTITION BY building_id ORDER BY slot_start)
    )"""

DAILY_COMPLETENESS = query(
    SLOT_LOADS,
    """
    SELECT building_id, reading_date, coalesce(all_rows, 0) AS n_rows,
        coalesce(filled, 0)::INT AS n_slots, n_slots / 96 AS completeness
    FROM (
        SELECT building_id, reading_ts::DATE AS reading_date, count(*) AS all_rows
        FROM meter_readings GROUP BY ALL
    )
    LEFT JOIN (SELECT building_id, reading_date, count(*) AS filled FROM loads GROUP BY ALL)
        USING (building_id, reading_date)
    FULL JOIN (
        SELECT building_id, DATE '2024-10-21' + day::INT AS reading_date
        FROM building_layouts, range(14) AS days(day)
    ) USING (building_id, reading_date)
    """,
)

READING_GAPS = query(
    SLOT_LOADS,
    _ADJACENT_SLOTS,
    """
    SELECT building_id, slot_start + INTERVAL 15 MINUTE AS gap_start, next_start AS gap_end,
        n_missing AS n_slots
    FROM neighbours WHERE n_missing > 0
    """,
)

FILL_SHORT_GAPS = query(
    SLOT_LOADS,
    _ADJACENT_SLOTS,
    """
    SELECT building_id, slot_start, load_wh, false AS interpolated FROM loads
    UNION ALL
    SELECT building_id, slot_start + to_minutes(15 * k),
        load_wh + (next_wh - load_wh) * k / (n_missing + 1), true
    FROM neighbours, range(1, 9) AS steps(k) WHERE k <= n_missing AND n_missing <= 8
    """,
)

STUCK_METER_RUNS = query(
    SLOT_LOADS,
    _ADJACENT_SLOTS,
    """
    SELECT building_id, min(slot_start) AS run_start,
        max(slot_start) + INTERVAL 15 MINUTE AS run_end,
        count(*) AS n_slots, min(load_wh) AS load_wh
    FROM (
        SELECT *, count(*) FILTER (n_missing > 0 OR next_wh != load_wh)
            OVER (PARTITION BY building_id ORDER BY slot_start DESC) AS later_breaks
        FROM neighbours
    )
    GROUP BY building_id, later_breaks HAVING count(*) >= 8
    """,
)

SUBMETER_BALANCE = query(
    TRUNCATED_VALUES,
    """
    SELECT building_id, reading_ts::DATE AS reading_date, count(*) AS n_checked,
        count(*) FILTER (excess > 0) AS n_violations, max(excess)::BIGINT AS worst_excess_wh,
        first(reading_ts ORDER BY excess DESC, reading_ts) AS worst_ts
    FROM (
        SELECT *,
            list_sum([trunc(s.wh)::BIGINT FOR s IN subs IF abs(s.wh) < 1e15]) - whole AS excess
        FROM whole_values
    )
    WHERE excess IS NOT NULL GROUP BY ALL HAVING n_violations > 0
    """,
)

RECONCILE_TOPIC_WITH_HISTORY = query(
    VALID_MESSAGES,
    f"""
    SELECT building_id, reading_ts::DATE AS reading_date,
        count(*) FILTER (sent IS NULL) AS n_history_only,
        count(*) FILTER (kept IS NULL) AS n_topic_only,
        count(*) FILTER (kept = sent) AS n_equal, count(*) FILTER (kept != sent) AS n_different
    FROM (
        SELECT building_id, reading_ts, list_sort(list_distinct(list({FINITE_GEN}))) AS kept
        FROM meter_readings GROUP BY ALL
    ) FULL JOIN (
        SELECT building_id, reading_ts, list_sort(list_distinct(list(gen))) AS sent
        FROM valid GROUP BY ALL
    ) USING (building_id, reading_ts)
    GROUP BY ALL
    """,
)

ARRIVAL_LAG_PROFILE = query(
    """
    lags AS (
        SELECT building_id, epoch_us(reading_ts) AS read, epoch_us(arrival_ts) AS arrived,
            abs(arrived - read) <= 604800000000 AS timed
        FROM meter_readings WHERE arrival_ts IS NOT NULL
    ),
    compared AS (
        SELECT *, max(read) FILTER (timed) OVER (
            PARTITION BY building_id ORDER BY arrived
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - read AS behind
        FROM lags
    )""",
    """
    SELECT building_id, n_clock_faults, n_timed, sorted[(n_timed + 1) // 2] AS lag_p50_us,
        sorted[(99 * n_timed + 99) // 100] AS lag_p99_us, n_behind, max_behind_us
    FROM (
        SELECT building_id, count(*) FILTER (NOT timed) AS n_clock_faults,
            count(*) FILTER (timed) AS n_timed,
            list_sort(list(arrived - read) FILTER (timed)) AS sorted,
            count(*) FILTER (timed AND behind > 0) AS n_behind,
            greatest(max(behind) FILTER (timed), 0) AS max_behind_us
        FROM compared GROUP BY building_id
    )
    """,
)

COMPARE_TIME_BASES = query(
    TRUNCATED_VALUES,
    *(f"""
        by_{base} AS (
            SELECT window_start, building_id, count(*) AS n, {rounded_mean("whole")} AS average
            FROM {explode_windows("whole_values", f"{base}_ts")} WHERE arrival_ts IS NOT NULL
            GROUP BY ALL
        )""" for base in ("arrival", "reading")),
    """
    SELECT window_start, building_id, coalesce(a.n, 0) AS n_by_arrival, a.average AS avg_by_arrival,
        coalesce(r.n, 0) AS n_by_reading, r.average AS avg_by_reading
    FROM by_arrival AS a FULL JOIN by_reading AS r USING (window_start, building_id)
    WHERE a.average IS DISTINCT FROM r.average
    """,
)

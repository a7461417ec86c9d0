"""DuckDB SQL equivalents of the `wattloom.plans.streams` queries."""

from wattloom.plans.common_sql import (
    LAYOUTS,
    MESSAGES,
    VALID_MEANS,
    VALID_MESSAGES,
    validate_messages,
    floor_timestamp,
    explode_windows,
    build_panes_cte,
    query,
    rounded_mean,
    format_timestamp,
)

_HOURLY_AVERAGES = f"""
    averages AS (
        SELECT window_start, building_id, count(*) AS n_values, avg(whole) AS gen_mean,
            {rounded_mean("whole")} AS gen_avg
        FROM {explode_windows("valid", "arrival_ts")} WHERE gen IS NOT NULL GROUP BY ALL
    )"""

INGEST_METER_STREAM = query(
    VALID_MESSAGES,
    _HOURLY_AVERAGES,
    "SELECT window_start, building_id, gen_avg FROM averages",
)

RESUME_METER_STREAM = query(
    VALID_MESSAGES,
    _HOURLY_AVERAGES,
    """
    SELECT building_id, history_rows, count(gen_avg) AS average_rows,
        count(gen_avg) AS topic_messages, coalesce(sum(gen_avg), 0)::BIGINT AS gen_avg_sum
    FROM (SELECT building_id, count(*) AS history_rows FROM valid GROUP BY ALL)
    LEFT JOIN averages USING (building_id) GROUP BY ALL
    """,
)

STREAM_BUILDING_HISTORY = query(
    VALID_MESSAGES,
    "SELECT building_id, reading_ts, meter_no, meter, wh FROM valid_values",
)

_VALID_WITH_ADDITIONS = f"""{LAYOUTS}, {MESSAGES},
    additions AS (
        SELECT * FROM layout_additions JOIN layouts USING (building_id) WHERE meter NOT IN meters
        QUALIFY row_number() OVER (
            PARTITION BY building_id, meter ORDER BY effective_ts, change_id
        ) = 1
    ),
    with_own_layout AS (
        SELECT m.*, l.meters || coalesce((
            SELECT list(a.meter ORDER BY a.effective_ts, a.change_id) FROM additions AS a
            WHERE a.building_id = m.building_id AND a.effective_ts <= m.reading_ts
        ), []) AS meters
        FROM messages AS m JOIN layouts AS l USING (building_id)
    ), {validate_messages("with_own_layout")}"""

STREAM_LAYOUT_ADDITIONS = query(
    _VALID_WITH_ADDITIONS,
    """
    SELECT building_id, meter, meter_no, count(*) AS n_readings, min(reading_ts) AS first_ts,
        count(wh) AS n_values, sum(wh) AS wh_sum
    FROM valid_values GROUP BY ALL
    """,
)

QUARANTINE_MESSAGES = query(
    VALID_MESSAGES,
    """
    SELECT message_id, arrival_ts, reason, octet_length(payload)::INT AS payload_bytes
    FROM checked WHERE reason IS NOT NULL
    """,
)

PUBLISH_MEAN_MESSAGES = query(
    VALID_MESSAGES,
    f"""
    SELECT {format_timestamp("window_start")} AS window_start_text, building_id, avg(whole) AS gen_mean
    FROM {explode_windows("valid", "arrival_ts", 300, 150)} WHERE gen IS NOT NULL GROUP BY ALL
    """,
)

LOAD_MEAN_MESSAGES = query(
    VALID_MEANS,
    "SELECT window_start, building_id, round(gen_mean)::BIGINT AS gen_avg FROM means",
)

SERVE_CURRENT_AVERAGE = query(
    VALID_MEANS,
    """
    SELECT building_id, window_start, gen_mean, arrival_ts FROM means
    QUALIFY row_number() OVER (
        PARTITION BY building_id ORDER BY window_start DESC, arrival_ts DESC, message_id DESC
    ) = 1
    """,
)

STREAM_WINDOW_COUNTS = query(
    VALID_MESSAGES,
    f"""
    SELECT window_start, building_id, count(*) AS n_messages, count(gen) AS n_values
    FROM {explode_windows("valid", "arrival_ts")} GROUP BY ALL
    """,
)

STREAM_EVENT_TIME_MEAN = query(
    VALID_MESSAGES,
    f"""
    SELECT window_start, building_id, count(*) AS n_values, avg(whole) AS gen_mean,
        {rounded_mean("whole")} AS gen_avg
    FROM {explode_windows("valid", "reading_ts")} WHERE gen IS NOT NULL GROUP BY ALL
    """,
)

STREAM_CLOSED_WINDOWS = query(
    VALID_MESSAGES,
    """
    kept AS (
        SELECT building_id, reading_ts, whole, max(reading_ts) OVER () AS last_watermark,
            max(reading_ts) OVER (
                ORDER BY arrival_ts::DATE GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ) AS watermark
        FROM valid WHERE gen IS NOT NULL AND reading_ts <= arrival_ts + INTERVAL 1 HOUR
    )""",
    f"""
    SELECT window_start, building_id, count(*) AS n_values, avg(whole) AS gen_mean
    FROM {explode_windows("kept", "reading_ts")}
    WHERE window_start + INTERVAL 1 HOUR <= last_watermark
        AND (watermark IS NULL OR window_start + INTERVAL 1 HOUR > watermark)
    GROUP BY ALL
    """,
)

STREAM_TUMBLING_PANES = query(
    VALID_MESSAGES, build_panes_cte("valid", "arrival_ts, message_id"), "FROM panes"
)

UPSERT_METER_AVERAGES = query(
    VALID_MESSAGES,
    f"""
    SELECT {floor_timestamp("reading_ts", 3600)} AS window_start, building_id, meter, count(*) AS n_values,
        {rounded_mean("trunc(wh)::BIGINT")} AS wh_avg
    FROM valid_values WHERE wh IS NOT NULL GROUP BY ALL
    """,
)

STREAM_DEDUPLICATE_READINGS = query(
    VALID_MESSAGES,
    """
    SELECT building_id, reading_ts, message_id, arrival_ts, gen FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY building_id, reading_ts ORDER BY arrival_ts, message_id
    ) = 1
    """,
)

STREAM_SILENT_BUILDINGS = query(
    VALID_MESSAGES,
    """
    SELECT building_id, arrival_ts AS silent_from,
        lead(arrival_ts) OVER (PARTITION BY building_id ORDER BY arrival_ts) AS resumed_at
    FROM (SELECT DISTINCT building_id, arrival_ts FROM valid)
    QUALIFY coalesce(resumed_at, max(arrival_ts) OVER ()) > arrival_ts + INTERVAL 3000 SECOND
    """,
)

STREAM_OVERLOAD_ALERTS = query(
    VALID_MESSAGES,
    _HOURLY_AVERAGES,
    """
    SELECT window_start, building_id, n_values, gen_mean, limit_wh
    FROM averages JOIN (
        SELECT building_id, list(gen ORDER BY gen)[(99 * count(*) + 99) // 100] AS limit_wh
        FROM meter_readings WHERE isfinite(gen) GROUP BY building_id
    ) USING (building_id)
    WHERE gen_mean > limit_wh
    """,
)

STREAM_LOAD_WITH_TEMPERATURE = query(
    VALID_MESSAGES,
    f"""
    SELECT * REPLACE (coalesce(n_samples, 0) AS n_samples)
    FROM (
        SELECT {floor_timestamp("reading_ts", 3600)} AS window_start, building_id, count(*) AS n_values,
            avg(whole) AS gen_mean
        FROM valid WHERE gen IS NOT NULL GROUP BY ALL
    ) LEFT JOIN (
        SELECT {floor_timestamp("sample_ts", 3600)} AS window_start, building_id, count(*) AS n_samples,
            avg(reading) AS temperature_mean
        FROM climate_samples WHERE sensor = 'temperature' AND isfinite(reading) GROUP BY ALL
    ) USING (window_start, building_id)
    """,
)

INGEST_CHANGING_CATALOG = query(
    _VALID_WITH_ADDITIONS,
    _HOURLY_AVERAGES,
    """
    SELECT building_id, stored_date, count(n_added) AS n_readings,
        coalesce(sum(n_added), 0)::BIGINT AS n_added_values, count(gen_avg) AS n_averages,
        coalesce(sum(gen_avg), 0)::BIGINT AS gen_avg_sum
    FROM (
        SELECT building_id, reading_ts::DATE AS stored_date,
            list_count(vals[len(layouts.meters) + 1:]) AS n_added
        FROM valid JOIN layouts USING (building_id)
        UNION ALL BY NAME
        SELECT building_id, window_start::DATE AS stored_date, gen_avg FROM averages
    ) GROUP BY ALL
    """,
)

FLUSH_IDLE_TOPIC = query(
    VALID_MESSAGES,
    _HOURLY_AVERAGES,
    """
    clock AS (
        SELECT greatest(max(arrival_ts), TIMESTAMPTZ '2024-11-06 18:20:00+00') FROM meter_messages
    )""",
    f"""
    SELECT 'average' AS kind, building_id, window_start AS start_ts, gen_mean FROM averages
    WHERE window_start + INTERVAL 1 HOUR <= (FROM clock)
    UNION ALL
    SELECT 'on_time', building_id, hour_start, avg(whole)
    FROM (SELECT *, {floor_timestamp("reading_ts", 3600)} AS hour_start FROM valid WHERE gen IS NOT NULL)
    WHERE arrival_ts < hour_start + INTERVAL 1 HOUR AND hour_start + INTERVAL 1 HOUR <= (FROM clock)
    GROUP BY building_id, hour_start
    UNION ALL
    SELECT 'silent', building_id, max(arrival_ts), NULL FROM valid GROUP BY building_id
    HAVING max(arrival_ts) + INTERVAL 30 MINUTE < (FROM clock)
    """,
)

REGISTER_ANALYST_TABLES = query(
    VALID_MESSAGES,
    _HOURLY_AVERAGES,
    """
    SELECT * EXCLUDE (value), count(*) AS n_rows, count(value) AS n_values, sum(value) AS total
    FROM (
        SELECT 'history' AS table_name, building_id, 'Gen' AS column_name, 2 AS column_no,
            'double' AS column_type, gen AS value
        FROM valid
        UNION ALL SELECT 'averages', building_id, 'Gen_Avg', 2, 'bigint', gen_avg FROM averages
        UNION ALL SELECT 'building' || building_id, building_id, meter, meter_no + 2, 'double', wh
        FROM valid_values WHERE building_id BETWEEN 1 AND 8
    ) GROUP BY ALL
    """,
)

SERVE_TOTAL_LOAD = query(
    VALID_MEANS,
    """
    SELECT window_start, count(*) AS n_buildings, sum(gen_mean) AS total_wh,
        first(building_id ORDER BY gen_mean DESC, building_id) AS top_building_id,
        max(gen_mean) AS top_wh
    FROM (
        FROM means QUALIFY row_number() OVER (
            PARTITION BY window_start, building_id ORDER BY arrival_ts DESC, message_id DESC
        ) = 1
    ) GROUP BY window_start
    """,
)

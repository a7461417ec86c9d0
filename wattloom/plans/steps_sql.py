"""DuckDB SQL equivalents of the `wattloom.plans.steps` queries."""

from wattloom.plans.common_sql import (
    ARCHIVE_CELLS,
    EXPORT_CELLS,
    EXPORT_COLUMNS,
    LAYOUTS,
    MESSAGES,
    VALID_MEANS,
    VALID_MESSAGES,
    TRUNCATED_VALUES,
    explode_windows,
    build_panes_cte,
    query,
    format_timestamp,
)

DECODE_MESSAGES = query(MESSAGES, "SELECT message_id, arrival_ts, line FROM messages")

NORMALIZE_TIMESTAMPS = query(
    MESSAGES, "SELECT message_id, f[1] AS time_text, reading_ts FROM messages"
)

ATTACH_LAYOUT = query(
    LAYOUTS,
    """
    SELECT building_id, reading_ts, array_to_string(meters, ',') AS meters
    FROM meter_readings LEFT JOIN layouts USING (building_id)
    """,
)

PARSE_READINGS = query(
    VALID_MESSAGES,
    """
    SELECT message_id, reason, building_id, reading_ts, gen FROM valid
    UNION ALL BY NAME SELECT message_id, reason FROM checked WHERE reason IS NOT NULL
    """,
)

MAIN_METER = query(
    TRUNCATED_VALUES, "SELECT building_id, reading_ts, whole AS gen FROM whole_values"
)

MEAN_BY_BUILDING = query(
    VALID_MESSAGES,
    """
    SELECT building_id, count(*) AS n_values, avg(whole) AS gen_mean
    FROM valid WHERE gen IS NOT NULL GROUP BY ALL
    """,
)

COUNT_BY_BUILDING = f"""
    SELECT window_start, building_id, count(*) AS n_messages, count(gen) AS n_values
    FROM {explode_windows("meter_readings", "reading_ts")} GROUP BY ALL
"""

SLIDING_MEAN = query(
    TRUNCATED_VALUES,
    f"""
    SELECT window_start, building_id, count(*) AS n_values, avg(whole) AS gen_mean
    FROM {explode_windows("whole_values", "reading_ts", 300, 150)} GROUP BY ALL
    """,
)

ARRIVAL_TIME_MEAN = query(
    TRUNCATED_VALUES,
    f"""
    SELECT window_start, building_id, count(*) AS n_values, avg(whole) AS gen_mean
    FROM {explode_windows("whole_values", "arrival_ts")} WHERE arrival_ts IS NOT NULL GROUP BY ALL
    """,
)

AVERAGE_ROWS = query(
    VALID_MEANS,
    "SELECT window_start, building_id, round_even(gen_mean, 0)::BIGINT AS gen_avg FROM means",
)

TUMBLING_PANES = query(
    TRUNCATED_VALUES,
    build_panes_cte("whole_values", "arrival_ts, reading_ts, whole"),
    "FROM panes",
)

FIRST_OBSERVATION = query(
    ARCHIVE_CELLS, "SELECT min(reading_ts) AS history_start FROM archive_cells"
)

NORMALIZE_EXPORT = query(
    EXPORT_CELLS,
    """
    SELECT export_id, line_no, IF(fault IS NULL, array_to_string(f, ','), line_text) AS line_text,
        fault AS reason
    FROM export_data
    UNION ALL
    SELECT export_id, 1, 'timestamp,' || string_agg(meter, ',' ORDER BY column_no), NULL
    FROM export_columns GROUP BY export_id
    UNION ALL
    SELECT *, 'bad_header' FROM export_lines ANTI JOIN export_widths USING (export_id)
    """,
)

SORT_CHRONOLOGICALLY = query(
    EXPORT_CELLS,
    """
    SELECT export_id, line_no, reading_ts,
        row_number() OVER (ORDER BY reading_ts, export_id, line_no) AS place
    FROM export_data WHERE fault IS NULL
    """,
)

DERIVE_CATALOG = query(
    EXPORT_COLUMNS,
    """
    SELECT building_id, string_agg(meter, ',' ORDER BY first_seen) AS meters
    FROM (
        SELECT building_id, meter, min((export_id, column_no)) AS first_seen
        FROM export_columns GROUP BY ALL
    )
    GROUP BY building_id
    """,
)

SPLIT_BY_BUILDING = query(
    EXPORT_CELLS,
    f"""
    SELECT export_id, line_no, building_id, concat_ws(
        ',', {format_timestamp("reading_ts")}, building_id,
        string_agg(f[column_no], ',' ORDER BY column_no)
    ) AS line
    FROM export_data JOIN export_columns USING (export_id)
    WHERE fault IS NULL GROUP BY export_id, line_no, building_id, reading_ts
    """,
)

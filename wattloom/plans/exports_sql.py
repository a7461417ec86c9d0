"""DuckDB reference SQL for the queries in `wattloom.plans.exports`."""

from wattloom.plans.common_sql import (
    ARCHIVE_CELLS,
    EXPORT_CELLS,
    explode_windows,
    query,
    rounded_mean,
    format_timestamp,
)

VALIDATE_EXPORTS = query(
    EXPORT_CELLS,
    """
    SELECT export_id, n_good IS NOT NULL AS header_ok, * EXCLUDE (export_id)
    FROM (
        SELECT export_id, count(*) FILTER (line_no != 1) AS n_lines FROM export_lines GROUP BY ALL
    )
    LEFT JOIN (
        SELECT export_id,
            count(*) FILTER (fault = 'bad_width') AS n_bad_width,
            count(*) FILTER (fault = 'bad_time') AS n_bad_time,
            count(*) FILTER (fault = 'bad_value') AS n_bad_value,
            count(line_no) FILTER (fault IS NULL) AS n_good,
            n_good - count(DISTINCT reading_ts) FILTER (fault IS NULL) AS n_repeated,
            min(reading_ts) FILTER (fault IS NULL) AS first_ts,
            max(reading_ts) FILTER (fault IS NULL) AS last_ts
        FROM export_widths LEFT JOIN export_data USING (export_id) GROUP BY export_id
    ) USING (export_id)
    """,
)

PREPARE_EXPORT_ARCHIVE = query(
    EXPORT_CELLS,
    """
    SELECT export_id, 1::BIGINT AS line_no,
        'timestamp,' || string_agg(meter, ',' ORDER BY column_no) AS line_text
    FROM export_columns GROUP BY export_id
    UNION ALL
    SELECT export_id, 1 + row_number() OVER (PARTITION BY export_id ORDER BY reading_ts, line_no),
        array_to_string(f, ',')
    FROM export_data WHERE fault IS NULL
    """,
)

LOAD_EXPORT_HISTORY = query(
    EXPORT_CELLS, "SELECT * EXCLUDE (meter_no) FROM export_cells"
)

EXPORT_TO_AVERAGES = query(
    EXPORT_CELLS,
    f"""
    SELECT window_start, building_id, {rounded_mean("trunc(wh)::BIGINT")} AS gen_avg
    FROM {explode_windows("export_cells", "reading_ts")}
    WHERE meter = 'Gen' AND wh IS NOT NULL GROUP BY ALL
    """,
)

SPLIT_ARCHIVE_BY_BUILDING = query(
    ARCHIVE_CELLS, "SELECT * EXCLUDE (cell) FROM archive_cells"
)

REPLAY_ARCHIVE_TO_TOPIC = query(
    ARCHIVE_CELLS,
    """
    restamped AS (
        SELECT *, make_timestamptz(
            epoch_us(TIMESTAMP '2025-01-01')
            + (
                epoch_us(reading_ts) - min(epoch_us(reading_ts)) OVER (PARTITION BY archive_id)
            ) // 15
        ) AS new_ts
        FROM archive_cells
    )""",
    f"""
    SELECT archive_id, line_no, building_id,
        concat_ws(',', {format_timestamp("new_ts")}, building_id, string_agg(cell, ',' ORDER BY meter_no))
            AS payload
    FROM restamped GROUP BY archive_id, line_no, building_id, new_ts
    """,
)

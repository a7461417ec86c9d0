"""DuckDB reference SQL for the queries in `wattloom.plans.maintenance`."""

from wattloom.plans.common_sql import (
    EXPORT_CELLS,
    EXPORT_COLUMNS,
    FINITE_GEN,
    MESSAGES,
    METER_VALUES,
    SLOT_LOADS,
    VALID_MESSAGES,
    validate_messages,
    query,
)

MERGE_MESSAGES_INTO_HISTORY = query(
    VALID_MESSAGES,
    f"""
    SELECT * EXCLUDE (message_id) FROM (
        SELECT building_id, reading_ts, arrival_ts, gen, 'message' AS origin, message_id FROM valid
        UNION ALL
        SELECT building_id, reading_ts, arrival_ts, {FINITE_GEN}, 'history', NULL
        FROM meter_readings
    )
    QUALIFY row_number() OVER (
        PARTITION BY building_id, reading_ts
        ORDER BY arrival_ts DESC NULLS LAST, origin DESC, message_id DESC, gen DESC NULLS LAST
    ) = 1
    """,
)

BACKFILL_HISTORY_FROM_EXPORTS = query(
    EXPORT_CELLS,
    """
    SELECT * EXCLUDE (line_no) FROM (
        SELECT building_id, reading_ts, export_id, line_no, max(wh) FILTER (meter = 'Gen') AS gen,
            (count(wh) FILTER (meter != 'Gen'))::INT AS n_sub_values,
            sum(wh) FILTER (meter != 'Gen') AS sub_total
        FROM export_cells GROUP BY ALL HAVING count(wh) > 0
    ) ANTI JOIN meter_readings USING (building_id, reading_ts)
    QUALIFY row_number() OVER (
        PARTITION BY building_id, reading_ts ORDER BY export_id DESC, line_no DESC
    ) = 1
    """,
)

COMPACT_HISTORY = f"""
    SELECT building_id, reading_ts::DATE AS reading_date, sum(n_rows)::BIGINT AS rows_before,
        count(*) AS rows_after, count(*) FILTER (n_different > 1) AS n_conflicts,
        sum(kept) AS gen_sum
    FROM (
        SELECT building_id, reading_ts, count(*) AS n_rows, count(DISTINCT value) AS n_different,
            list(value ORDER BY arrival_ts DESC NULLS LAST, value DESC NULLS LAST)[1] AS kept
        FROM (SELECT *, {FINITE_GEN} AS value FROM meter_readings) GROUP BY ALL
    )
    GROUP BY ALL
"""

REPROCESS_UNKNOWN_BUILDINGS = query(
    EXPORT_COLUMNS,
    MESSAGES,
    """
    found AS (
        SELECT building_id, export_id, list(meter ORDER BY column_no) AS meters
        FROM export_columns ANTI JOIN building_layouts USING (building_id)
        GROUP BY building_id, export_id
        QUALIFY export_id = max(export_id) OVER (PARTITION BY building_id)
    )""",
    validate_messages("messages JOIN found USING (building_id)"),
    "SELECT DISTINCT message_id, meter, building_id, reading_ts, wh, export_id FROM valid_values",
)

REFRESH_DAILY_ENERGY = query(
    SLOT_LOADS,
    """
    SELECT building_id, reading_date, count(*)::INT AS n_slots, sum(load_wh) AS energy_wh,
        EXISTS (
            FROM meter_readings AS r
            WHERE r.building_id = loads.building_id AND r.reading_ts::DATE = loads.reading_date
                AND isfinite(r.gen) AND r.arrival_ts >= '2024-11-02 12:10:00+00'
        ) AS refreshed
    FROM loads GROUP BY building_id, reading_date
    """,
)

ROLL_UP_OLD_HISTORY = query(
    METER_VALUES,
    """
    SELECT building_id, meter, reading_date, IF(is_retired, 'hourly', 'raw') AS tier,
        IF(is_retired, count(DISTINCT hour(reading_ts)), count(*)) AS n_stored,
        count(*) AS n_values, sum(wh) AS wh_sum, min(wh) AS wh_min, max(wh) AS wh_max
    FROM (
        SELECT *, reading_ts::DATE AS reading_date, reading_date < DATE '2024-10-28' AS is_retired
        FROM meter_values
    ) GROUP BY building_id, meter, reading_date, is_retired
    """,
)

"""DuckDB reference SQL for the queries in `wattloom.plans.history`."""

from wattloom.plans.common_sql import (
    FINITE_GEN,
    FINITE_SUBS,
    LAYOUTS,
    METER_VALUES,
    VALID_MESSAGES,
    query,
    format_timestamp,
)


def _sub_meter_columns(sub_meter_ids) -> str:
    return ", ".join(
        f"vals[list_position(meters, 'Sub_{n}')] AS sub_{n}" for n in sub_meter_ids
    )


ROUTE_HISTORY_BY_BUILDING = f"""
    SELECT building_id, count(*) AS n_readings, min(reading_ts) AS first_ts,
        max(reading_ts) AS last_ts, sum({FINITE_GEN}) AS gen_sum,
        sum(len({FINITE_SUBS}))::BIGINT AS n_sub_values
    FROM meter_readings GROUP BY building_id
"""

WRITE_BUILDING_TABLES = """
    SELECT building_id, array_to_string([entry.name FOR entry IN schema_fields], ',') AS header,
        count(reading_ts) AS n_rows
    FROM building_layouts LEFT JOIN meter_readings USING (building_id) GROUP BY ALL
"""

PARTITION_HISTORY_BY_DATE = f"""
    SELECT reading_ts::DATE AS reading_date, building_id, reading_ts, arrival_ts,
        {FINITE_GEN} AS gen, coalesce(len(subs), 0)::INT AS n_subs
    FROM meter_readings
    WHERE reading_ts >= '2024-10-27 06:00:00+00' AND reading_ts < '2024-10-29 18:00:00+00'
"""

WRITE_BOUNDED_BATCHES = """
    SELECT building_id, (place + 95) // 96 AS batch_no, count(*)::INT AS n_rows,
        min(reading_ts) AS first_ts, max(reading_ts) AS last_ts
    FROM (
        SELECT *, row_number() OVER (PARTITION BY building_id ORDER BY reading_ts) AS place
        FROM meter_readings
    )
    GROUP BY ALL
"""

UNIFIED_HISTORY = query(
    VALID_MESSAGES,
    f"""
    SELECT reading_ts, building_id, gen, {_sub_meter_columns(range(1, 15))},
        list_count([
            v FOR v, i IN vals IF NOT regexp_full_match(meters[i], 'Gen|Sub_([1-9]|1[0-4])')
        ])::INT AS n_other_values
    FROM valid
    """,
)

SPARSE_HISTORY = query(
    METER_VALUES,
    """
    SELECT building_id, reading_ts AS cell_ts, 'meter' AS family, meter AS cell_name,
        wh AS cell_value
    FROM meter_values
    UNION ALL
    SELECT building_id, sample_ts, 'climate', sensor, reading
    FROM climate_samples WHERE isfinite(reading)
    """,
)

EXTRACT_BUILDING_HISTORY = query(
    VALID_MESSAGES,
    f"""
    SELECT reading_ts, building_id, gen, {_sub_meter_columns([12, 2, 5, 7])}
    FROM valid WHERE building_id = 1
    """,
)

ENCODE_HISTORY_MESSAGES = query(
    LAYOUTS,
    """
    fields AS (
        SELECT reading_no, building_id, reading_ts, place,
            IF(place = 1, gen, [s.wh FOR s IN subs IF s.meter = meters[place]][1]) AS wh
        FROM (
            SELECT *, generate_subscripts(meters, 1) AS place
            FROM (SELECT *, row_number() OVER () AS reading_no FROM meter_readings)
            JOIN layouts USING (building_id)
        )
    ),
    printed AS (
        SELECT *, replace(split_part(abs(wh)::VARCHAR, 'e', 1), '.', '') AS digits,
            TRY_CAST(split_part(wh::VARCHAR, 'e', 2) AS INT) AS exponent,
            IF(wh < 0, '-', '') AS minus
        FROM fields
    ),
    spelled AS (
        SELECT *, CASE
            WHEN wh IS NULL OR NOT isfinite(wh) THEN ''
            WHEN wh = 0 THEN '0.0'
            WHEN exponent IS NULL THEN wh::VARCHAR
            WHEN exponent < 0 THEN minus || '0.' || repeat('0', -exponent - 1) || digits
            ELSE minus || rpad(digits, exponent + 1, '0') || '.0'
        END AS cell
        FROM printed
    )""",
    f"""
    SELECT building_id, reading_ts,
        concat_ws(',', {format_timestamp("reading_ts")}, building_id, string_agg(cell, ',' ORDER BY place))
            AS payload
    FROM spelled GROUP BY reading_no, building_id, reading_ts
    """,
)

RETIME_HISTORY = f"""
    SELECT building_id, reading_ts,
        make_timestamptz(
            epoch_us(TIMESTAMP '2025-01-01')
            + (epoch_us(reading_ts) - min(epoch_us(reading_ts)) OVER ()) // 15
        ) AS new_ts,
        {FINITE_GEN} / 15 AS gen_scaled, list_sum({FINITE_SUBS}) / 15 AS sub_total_scaled
    FROM meter_readings
"""

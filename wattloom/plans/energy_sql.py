"""DuckDB reference SQL for the exact (non-approximate) queries in `wattloom.plans.energy`."""

from wattloom.plans.common_sql import FINITE_GEN, METER_VALUES, SLOT_LOADS, query

_INTEGER_LOADS = """
    whole_loads AS (
        SELECT * REPLACE (TRY_CAST(trunc(load_wh) AS BIGINT) AS load_wh)
        FROM loads WHERE abs(load_wh) < 1e15
    )"""

BUILDING_SUMMARY = """
    SELECT building_id, count(reading_ts) AS n_readings,
        count(*) FILTER (abs(gen) < 1e15) AS n_values,
        avg(trunc(gen)) FILTER (abs(gen) < 1e15) AS gen_mean, min(reading_ts) AS first_ts,
        max(reading_ts) AS last_ts, (SELECT min(reading_ts) FROM meter_readings) AS history_start
    FROM meter_readings FULL JOIN building_layouts USING (building_id) GROUP BY building_id
"""

ENERGY_ROLLUP = query(
    SLOT_LOADS,
    """
    SELECT grain, date_trunc(grain, reading_date)::DATE AS period_start, building_id,
        count(DISTINCT building_id) AS n_buildings, count(*) AS n_slots,
        sum(load_wh) / 1000 AS energy_kwh
    FROM loads, (VALUES ('day'), ('week'), ('month')) AS grains(grain)
    GROUP BY grain, period_start, ROLLUP (building_id)
    """,
)

SUBMETER_BREAKDOWN = query(
    METER_VALUES,
    "taken AS (FROM meter_values WHERE isfinite(gen))",
    """
    SELECT building_id, meter, total / n AS mean_wh, IF(main > 0, total / main, NULL) AS share
    FROM (
        SELECT building_id, meter, sum(wh) AS total FROM taken WHERE meter != 'Gen' GROUP BY ALL
        UNION ALL
        SELECT building_id, 'Unmetered', sum(IF(meter = 'Gen', wh, -wh)) FROM taken GROUP BY ALL
    ) JOIN (
        SELECT building_id, count(*) AS n, sum(wh) AS main FROM taken WHERE meter = 'Gen'
        GROUP BY ALL
    ) USING (building_id)
    """,
)

DAILY_PEAK_DEMAND = query(
    SLOT_LOADS,
    """
    SELECT *, max(peak_kw) OVER (
        PARTITION BY building_id, date_trunc('month', reading_date) ORDER BY reading_date
    ) AS month_peak_kw
    FROM (
        SELECT building_id, reading_date, count(*)::INT AS n_slots, max(load_wh) / 250 AS peak_kw,
            first(slot_start ORDER BY load_wh DESC, slot_start) AS peak_start,
            min(load_wh) / 250 AS base_kw,
            IF(peak_kw > 0, avg(load_wh) / max(load_wh), NULL) AS load_factor
        FROM loads GROUP BY building_id, reading_date
    )
    """,
)

COINCIDENT_PEAK = query(
    SLOT_LOADS,
    _INTEGER_LOADS,
    """
    SELECT reading_date, building_id, slot_start AS peak_start, total_wh, load_wh,
        IF(total_wh > 0, load_wh / total_wh, NULL) AS share
    FROM (
        SELECT *, (sum(load_wh) OVER (PARTITION BY slot_start))::BIGINT AS total_wh FROM whole_loads
    )
    QUALIFY rank() OVER (PARTITION BY reading_date ORDER BY total_wh DESC, slot_start) = 1
    """,
)

TOP_CONSUMERS = query(
    SLOT_LOADS,
    _INTEGER_LOADS,
    """
    SELECT reading_date,
        (row_number() OVER (PARTITION BY reading_date ORDER BY energy_wh DESC, building_id))::INT
            AS place,
        building_id, energy_wh, n_slots,
        (sum(energy_wh) OVER (PARTITION BY reading_date))::BIGINT AS day_total_wh
    FROM (
        SELECT reading_date, building_id, sum(load_wh)::BIGINT AS energy_wh,
            count(*)::INT AS n_slots
        FROM whole_loads GROUP BY ALL
    )
    QUALIFY place <= 10
    """,
)

WEEKLY_LOAD_PROFILE = query(
    SLOT_LOADS,
    """
    SELECT building_id, isodow(slot_start)::INT AS iso_weekday,
        hour(slot_start)::INT AS hour_of_day,
        count(*) AS n_slots, avg(load_wh) AS mean_wh, median(load_wh) AS median_wh,
        min(load_wh) AS min_wh, max(load_wh) AS max_wh
    FROM loads GROUP BY ALL
    """,
)

WEEK_OVER_WEEK_ENERGY = query(
    SLOT_LOADS,
    """
    SELECT later.building_id, later.reading_date, count(*)::INT AS n_slots,
        sum(later.load_wh) AS energy_wh, sum(earlier.load_wh) AS prior_wh,
        IF(prior_wh > 0, energy_wh / prior_wh, NULL) AS ratio
    FROM loads AS later JOIN loads AS earlier ON later.building_id = earlier.building_id
        AND later.slot_start = earlier.slot_start + INTERVAL 168 HOUR
    GROUP BY later.building_id, later.reading_date
    """,
)

LOAD_DURATION_CURVE = query(
    SLOT_LOADS,
    """
    SELECT building_id, p::INT AS time_percent, len(sorted) AS n_slots,
        sorted[greatest(1, (p * len(sorted) + 99) // 100)] AS load_wh
    FROM (
        SELECT building_id, list(load_wh ORDER BY load_wh DESC) AS sorted FROM loads GROUP BY ALL
    ),
        range(0, 101, 5) AS percents(p)
    """,
)

LOAD_SPIKES = query(
    SLOT_LOADS,
    """
    SELECT building_id, slot_start, load_wh, (count(*) OVER context)::INT AS n_context,
        avg(load_wh) OVER context AS context_mean,
        (load_wh - context_mean) / greatest(1, stddev_samp(load_wh) OVER context) AS score
    FROM loads WINDOW context AS (
        PARTITION BY building_id ORDER BY epoch(slot_start)
        RANGE BETWEEN 86400 PRECEDING AND 900 PRECEDING
    )
    QUALIFY n_context >= 48 AND abs(score) > 4
    """,
)

READINGS_WITH_TEMPERATURE = query(
    """
    samples AS (
        SELECT building_id, sample_ts, max(reading) AS temperature FROM climate_samples
        WHERE sensor = 'temperature' AND isfinite(reading) GROUP BY ALL
    ),
    matched AS (
        SELECT r.*, s.sample_ts, s.temperature,
            r.reading_ts <= s.sample_ts + INTERVAL 2 HOUR AS fresh
        FROM meter_readings AS r ASOF LEFT JOIN samples AS s
            ON r.building_id = s.building_id AND r.reading_ts >= s.sample_ts
    )""",
    f"""
    SELECT building_id, reading_ts, {FINITE_GEN} AS gen, IF(fresh, sample_ts, NULL) AS sample_ts,
        IF(fresh, temperature, NULL) AS temperature
    FROM matched
    """,
)

METER_CORRELATIONS = query(
    METER_VALUES,
    """
    SELECT a.building_id, a.meter AS meter_a, b.meter AS meter_b, count(*) AS n_pairs,
        IF(min(a.wh) < max(a.wh) AND min(b.wh) < max(b.wh), corr(a.wh, b.wh), NULL) AS correlation
    FROM meter_values AS a JOIN meter_values AS b
        ON a.reading_no = b.reading_no AND a.meter < b.meter
    GROUP BY ALL
    """,
)

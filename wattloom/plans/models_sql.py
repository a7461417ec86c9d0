"""DuckDB SQL equivalents of the `wattloom.plans.models` queries that can be expressed in SQL."""

from wattloom.plans.common_sql import TRUNCATED_VALUES, query

CLIPPED_BASELINE = query(
    TRUNCATED_VALUES,
    "kept_0 AS (SELECT building_id, whole::HUGEINT AS x, 0 AS n_rounds FROM whole_values)",
    *(f"""
        kept_{step + 1} AS MATERIALIZED (
            SELECT building_id, x,
                n_rounds + (count(*) OVER (PARTITION BY building_id) < n)::INT AS n_rounds
            FROM kept_{step} JOIN (
                SELECT building_id, count(*) AS n, sum(x) AS total, sum(x * x) AS squares
                FROM kept_{step} GROUP BY ALL
            ) USING (building_id)
            WHERE (n * x - total) * (n * x - total) <= 9 * (n * squares - total * total)
        )""" for step in range(20)),
    """
    SELECT building_id, n_values, count(*) AS n_kept, n_rounds, avg(x) AS mean_wh,
        stddev_pop(x) AS stddev_wh
    FROM kept_20 JOIN (SELECT building_id, count(*) AS n_values FROM kept_0 GROUP BY ALL)
        USING (building_id)
    GROUP BY ALL
    """,
)

TEMPERATURE_RESPONSE = query(
    """
    days AS (
        FROM (
            SELECT building_id, reading_ts::DATE AS day, avg(gen) AS y FROM meter_readings
            WHERE isfinite(gen) GROUP BY ALL HAVING count(DISTINCT hour(reading_ts)) >= 18
        ) JOIN (
            SELECT building_id, sample_ts::DATE AS day, greatest(0, 15.5 - avg(reading)) AS x
            FROM climate_samples WHERE sensor = 'temperature' AND isfinite(reading)
            GROUP BY ALL HAVING count(DISTINCT hour(sample_ts)) >= 18
        ) USING (building_id, day)
    ),
    fits AS (
        SELECT building_id, count(*)::INT AS n_days, avg(x) AS mean_x, avg(y) AS mean_y,
            max(y) - min(y) >= 0.001 AS y_varies, corr(x, y) AS r,
            CASE WHEN max(x) - min(x) >= 0.001
                THEN IF(y_varies, covar_pop(x, y) / var_pop(x), 0) END
                AS slope
        FROM days GROUP BY building_id HAVING count(*) >= 3
    )""",
    """
    SELECT building_id, n_days, mean_y - slope * mean_x AS base_wh, slope AS wh_per_degree,
        IF(slope IS NOT NULL AND y_varies, r * r, NULL) AS r_squared
    FROM fits
    """,
)

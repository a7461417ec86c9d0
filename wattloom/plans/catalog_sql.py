"""DuckDB reference queries for `wattloom.plans.catalog`."""

from wattloom.plans.common_sql import EXPORT_COLUMNS, LAYOUTS, METER_VALUES, query

_REGISTERED = """
    registered AS (
        SELECT building_id, unnest(meters) AS meter,
            (generate_subscripts(meters, 1) - 1)::INT AS meter_no
        FROM layouts
    )"""

DERIVE_METER_CATALOG = query(EXPORT_COLUMNS, "FROM export_columns")

CATALOG_FILE_ROUND_TRIP = """
    SELECT building_id, (place - 1)::INT AS field_no, entry.name AS field_name,
        entry.type AS field_type, entry.mode AS field_mode
    FROM (
        SELECT *, unnest(schema_fields) AS entry, generate_subscripts(schema_fields, 1) AS place
        FROM building_layouts
    )
"""

MERGE_CATALOG_FROM_EXPORTS = query(
    LAYOUTS,
    _REGISTERED,
    EXPORT_COLUMNS,
    """
    mentions AS (
        FROM (
            SELECT building_id, meter, NULL::BIGINT AS added_by, meter_no AS place FROM registered
            UNION ALL SELECT building_id, meter, export_id, column_no FROM export_columns
        )
        QUALIFY row_number() OVER (
            PARTITION BY building_id, meter ORDER BY added_by NULLS FIRST
        ) = 1
    )""",
    """
    SELECT building_id, meter,
        (row_number() OVER (PARTITION BY building_id ORDER BY added_by NULLS FIRST, place) - 1)::INT
            AS meter_no,
        added_by
    FROM mentions
    """,
)

CATALOG_DRIFT = query(
    LAYOUTS,
    EXPORT_COLUMNS,
    """
    SELECT export_id, building_id,
        CASE
            WHEN meters IS NULL THEN 'new'
            WHEN named = meters THEN 'same'
            WHEN list_sort(named) = list_sort(meters) THEN 'reordered'
            ELSE 'changed'
        END AS status,
        coalesce(array_to_string([m FOR m IN named IF meters IS NULL OR m NOT IN meters], ','), '')
            AS added,
        coalesce(array_to_string([m FOR m IN meters IF m NOT IN named], ','), '') AS removed
    FROM (
        SELECT export_id, building_id, list(meter ORDER BY column_no) AS named
        FROM export_columns GROUP BY ALL
    ) LEFT JOIN layouts USING (building_id)
    """,
)

LAYOUT_CONFORMANCE = query(
    LAYOUTS,
    _REGISTERED,
    METER_VALUES,
    """
    SELECT building_id, meter, meter_no, coalesce(n_finite, 0) AS n_values,
        coalesce(n_listed - n_finite, 0) AS n_blank,
        coalesce(n_readings, 0) - coalesce(n_listed, 0) AS n_absent
    FROM (
        SELECT building_id, meter, count(*) AS n_listed, count(*) FILTER (isfinite(wh)) AS n_finite
        FROM listed_values GROUP BY ALL
    )
    FULL JOIN registered USING (building_id, meter)
    LEFT JOIN (SELECT building_id, count(*) AS n_readings FROM meter_readings GROUP BY ALL)
        USING (building_id)
    WHERE meter != 'Gen'
    """,
)

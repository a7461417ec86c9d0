"""DuckDB parsing expressions and CTEs shared by the `*_sql` modules.

These implement the specification independently of the Spark code, using per-field parsing, plain
joins and integer arithmetic. Input tables are views of the same name, and the time zone is UTC.
"""


def parse_timestamp(field: str) -> str:
    """Return SQL that parses a field as a timestamp, or null if it is invalid."""
    datetime_pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    offset_pattern = r"[+-]((0\d|1[0-7]):[0-5]\d|18:00)"
    return f"""
        CASE WHEN regexp_full_match({field}, '{datetime_pattern}(Z|{offset_pattern})?') THEN (
            TRY_CAST(regexp_extract({field}, '^{datetime_pattern}') AS TIMESTAMP) - to_minutes(
                CASE WHEN regexp_matches({field}, '{offset_pattern}$') THEN
                    IF({field}[-6] = '-', -1, 1)
                    * (60 * TRY_CAST({field}[-5:-4] AS INT) + TRY_CAST({field}[-2:] AS INT))
                ELSE 0 END
            )
        ) AT TIME ZONE 'UTC' END"""


def parse_building_id(field: str) -> str:
    """Return SQL that parses a field as a building ID, or null if it is invalid."""
    return rf"IF(regexp_full_match({field}, ' *\d{{1,18}} *'), TRY_CAST({field} AS BIGINT), NULL)"


def parse_number(field: str) -> str:
    """Return SQL that parses a field as a double, or null if it is invalid or out of range."""
    return rf"""
        CASE WHEN regexp_full_match({field}, ' *[+-]?\d+(\.\d+)?([Ee][+-]?\d+)? *')
            AND abs(TRY_CAST({field} AS DOUBLE)) < 1e15 THEN TRY_CAST({field} AS DOUBLE) END"""


def has_invalid_cell(cells: str) -> str:
    """Return a SQL predicate that is true if any cell is neither blank nor a valid number."""
    return f"len([c FOR c IN {cells} IF trim(c, ' ') != '' AND ({parse_number('c')}) IS NULL]) > 0"


def format_timestamp(ts_col: str) -> str:
    """Return SQL that formats a timestamp for a message payload."""
    return rf"regexp_replace(strftime({ts_col}::TIMESTAMP, '%Y-%m-%d %H:%M:%S.%f'), '\.0+$', '')"


def floor_timestamp(ts_col: str, seconds: int) -> str:
    """Return SQL that floors a timestamp to the start of its epoch-aligned interval."""
    micros = f"{seconds * 1_000_000}::BIGINT"
    remainder = f"(epoch_us({ts_col}) % {micros} + {micros}) % {micros}"
    return f"make_timestamptz(epoch_us({ts_col}) - {remainder})"


def explode_windows(
    source: str, ts_col: str, duration: int = 3600, slide: int = 1800
) -> str:
    """Return a subquery that repeats each row per sliding window, adding `window_start`."""
    return f"""(
        SELECT *, {floor_timestamp(ts_col, slide)} - to_seconds(hop * {slide}) AS window_start
        FROM {source}, range({duration // slide}) AS hops(hop)
    )"""


def rounded_mean(int_expr: str) -> str:
    """Return SQL for the exact mean of an integer expression, rounded half away from zero."""
    total = f"sum({int_expr})"
    count = f"count({int_expr})"
    return f"(sign({total}) * ((2 * abs({total}) + {count}) // (2 * {count})))::BIGINT"


def query(*parts: str) -> str:
    """Build a `WITH` query from CTE definitions followed by a final statement."""
    *ctes, statement = parts
    return f"WITH {', '.join(ctes)} {statement}"


def split_payloads(table: str) -> str:
    """Return a subquery adding the decoded `line` and fields `f`, both null for invalid UTF-8."""
    return f"""(
        SELECT *, string_split(line, ',') AS f
        FROM (SELECT *, rtrim(try(decode(payload)), chr(13) || chr(10)) AS line FROM {table})
    )"""


def validate_messages(source: str) -> str:
    """Build the `checked`, `valid` and `valid_values` CTEs from messages with their `meters`."""
    return f"""
        checked AS (
            SELECT *, CASE
                WHEN line IS NULL THEN 'bad_encoding'
                WHEN reading_ts IS NULL THEN 'bad_timestamp'
                WHEN meters IS NULL THEN 'unknown_building'
                WHEN len(f) - 2 > len(meters) THEN 'too_many_fields'
                WHEN {has_invalid_cell("f[3:]")} THEN 'bad_value'
            END AS reason
            FROM {source}
        ),
        valid AS (
            SELECT *, vals[1] AS gen, trunc(vals[1])::BIGINT AS whole FROM checked
            WHERE reason IS NULL
        ),
        valid_values AS (
            SELECT *, (place - 1)::INT AS meter_no, meters[place] AS meter, vals[place] AS wh
            FROM (SELECT *, generate_subscripts(meters, 1) AS place FROM valid)
        )"""


def build_panes_cte(source: str, order_by: str) -> str:
    """Build the `panes` CTE: hourly trigger panes over `whole`, processed in `order_by` order."""
    return f"""
        timed AS (
            SELECT *, {floor_timestamp("reading_ts", 3600)} AS window_start,
                arrival_ts >= window_start + INTERVAL 1 HOUR AS is_late
            FROM {source} WHERE whole IS NOT NULL AND arrival_ts < window_start + INTERVAL 90 MINUTE
        ),
        accumulated AS (
            SELECT window_start, building_id, is_late, count(*) OVER so_far AS n_values,
                avg(whole) OVER so_far AS gen_mean, count(*) FILTER (is_late) OVER so_far AS n_late,
                lead(is_late) OVER so_far IS DISTINCT FROM is_late AS is_last_of_kind
            FROM timed WINDOW so_far AS (
                PARTITION BY window_start, building_id ORDER BY {order_by} ROWS UNBOUNDED PRECEDING
            )
        ),
        fired AS (
            SELECT *, 'early' AS timing FROM accumulated WHERE NOT is_late AND n_values % 2 = 0
            UNION ALL SELECT *, 'on_time' FROM accumulated WHERE NOT is_late AND is_last_of_kind
            UNION ALL SELECT *, 'late' FROM accumulated WHERE is_late AND n_late % 4 = 0
            UNION ALL SELECT *, 'final' FROM accumulated WHERE n_late % 4 != 0 AND is_last_of_kind
        ),
        panes AS (
            SELECT window_start, building_id,
                row_number() OVER (PARTITION BY window_start, building_id ORDER BY n_values, timing)
                    AS pane_no,
                timing, n_values, gen_mean
            FROM fired
        )"""


LAYOUTS = """
    layouts AS (
        SELECT building_id, [entry.name FOR entry IN schema_fields[3:]] AS meters
        FROM building_layouts
    )"""

MESSAGES = f"""
    messages AS (
        SELECT *, {parse_timestamp("f[1]")} AS reading_ts, {parse_building_id("f[2]")} AS building_id,
            [{parse_number("c")} FOR c IN f[3:]] AS vals
        FROM {split_payloads("meter_messages")}
    )"""

# `checked`: all messages with their rejection reason, if any. `valid`: messages that pass
# validation. `valid_values`: one row per valid message and meter.
VALID_MESSAGES = f"{LAYOUTS}, {MESSAGES}, {validate_messages('messages LEFT JOIN layouts USING (building_id)')}"

VALID_MEANS = f"""
    means AS (
        SELECT * FROM (
            SELECT message_id, arrival_ts, {parse_timestamp("f[1]")} AS window_start,
                {parse_building_id("f[2]")} AS building_id, {parse_number("f[3]")} AS gen_mean
            FROM {split_payloads("mean_messages")} WHERE len(f) = 3
        ) WHERE window_start IS NOT NULL AND building_id IS NOT NULL AND gen_mean IS NOT NULL
    )"""

# `export_columns`: the meter columns of exports with a valid header.
EXPORT_COLUMNS = r"""
    export_fields AS (
        SELECT *, string_split(rtrim(line_text, chr(13) || chr(10)), ';') AS f FROM export_lines
    ),
    header_names AS (
        SELECT export_id, f[1] AS time_name, unnest(f) AS name,
            generate_subscripts(f, 1) AS column_no
        FROM export_fields WHERE line_no = 1
    ),
    named_columns AS (
        SELECT export_id, time_name, column_no::INT AS column_no,
            TRY_CAST(regexp_extract(name, '^(\d{1,18})_', 1) AS BIGINT) AS building_id,
            CASE
                WHEN regexp_full_match(name, '\d{1,18}_Main Meter_Active energy') THEN 'Gen'
                WHEN regexp_full_match(name, '\d{1,18}_Sub Meter Id\d+_Active energy')
                    THEN 'Sub_' || regexp_extract(name, 'Id(\d+)', 1)
            END AS meter
        FROM header_names WHERE column_no > 1
    ),
    refused_exports AS (
        SELECT export_id FROM named_columns GROUP BY export_id, time_name, building_id
        HAVING time_name != 'Timestamp' OR count(DISTINCT meter) < count(*)
            OR arg_min(meter, column_no) != 'Gen' OR max(column_no) - min(column_no) >= count(*)
    ),
    export_columns AS (
        SELECT export_id, column_no, building_id,
            column_no - min(column_no) OVER (PARTITION BY export_id, building_id) AS meter_no, meter
        FROM named_columns WHERE export_id NOT IN (FROM refused_exports)
    )"""

# `export_data`: data lines with their validation errors. `export_cells`: the cells of valid lines.
EXPORT_CELLS = f"""{EXPORT_COLUMNS},
    export_widths AS (SELECT export_id, max(column_no) AS width FROM export_columns GROUP BY ALL),
    export_data AS (
        SELECT *, CASE
            WHEN len(f) != width THEN 'bad_width'
            WHEN reading_ts IS NULL THEN 'bad_time'
            WHEN {has_invalid_cell("f[2:]")} THEN 'bad_value'
        END AS fault
        FROM (SELECT *, {parse_timestamp("f[1]")} AS reading_ts FROM export_fields WHERE line_no != 1)
        JOIN export_widths USING (export_id)
    ),
    export_cells AS (
        SELECT export_id, line_no, building_id, meter_no, meter, reading_ts,
            {parse_number("f[column_no]")} AS wh
        FROM export_data JOIN export_columns USING (export_id) WHERE fault IS NULL
    )"""

# `archive_cells`: the cells of valid archive lines.
ARCHIVE_CELLS = rf"""
    archive_fields AS (
        SELECT *, string_split(rtrim(line_text, chr(13) || chr(10)), ',') AS f FROM archive_lines
    ),
    archive_names AS (
        SELECT archive_id, len(f) AS width, unnest(f) AS meter, generate_subscripts(f, 1) AS place
        FROM archive_fields
        WHERE line_no = 1 AND f[1] = 'timestamp' AND f[2] = 'Gen'
            AND len([n FOR n IN f[3:] IF NOT regexp_full_match(n, 'Gen|Sub_\d+')]) = 0
    ),
    archive_columns AS (
        SELECT *, count(*) FILTER (meter = 'Gen') OVER so_far - 1 AS building_no,
            (place - max(place) FILTER (meter = 'Gen') OVER so_far)::INT AS meter_no
        FROM archive_names WHERE place > 1 WINDOW so_far AS (PARTITION BY archive_id ORDER BY place)
    ),
    archive_cells AS (
        SELECT archive_id, line_no, first_building_id + building_no AS building_id, meter_no, meter,
            reading_ts, {parse_number("f[place]")} AS wh, f[place] AS cell
        FROM (SELECT *, {parse_timestamp("f[1]")} AS reading_ts FROM archive_fields WHERE line_no != 1)
        JOIN archive_columns USING (archive_id)
        WHERE len(f) = width AND reading_ts IS NOT NULL AND NOT {has_invalid_cell("f[2:]")}
    )"""

TRUNCATED_VALUES = """
    whole_values AS (
        SELECT *, TRY_CAST(trunc(gen) AS BIGINT) AS whole FROM meter_readings WHERE abs(gen) < 1e15
    )"""

METER_VALUES = """
    listed_values AS (
        SELECT reading_no, building_id, reading_ts, gen, entry.meter, entry.wh
        FROM (
            SELECT *, unnest(list_prepend({'meter': 'Gen', 'wh': gen}, subs)) AS entry
            FROM (SELECT *, row_number() OVER () AS reading_no FROM meter_readings)
        )
    ),
    meter_values AS MATERIALIZED (FROM listed_values WHERE isfinite(wh))"""

SLOT_LOADS = f"""
    loads AS (
        SELECT building_id, {floor_timestamp("reading_ts", 900)} AS slot_start,
            reading_ts::DATE AS reading_date, gen AS load_wh
        FROM meter_readings WHERE isfinite(gen)
        QUALIFY row_number() OVER (
            PARTITION BY building_id, slot_start
            ORDER BY reading_ts DESC, arrival_ts DESC NULLS LAST, gen DESC
        ) = 1
    )"""

FINITE_GEN = "IF(isfinite(gen), gen, NULL)"
FINITE_SUBS = "[s.wh FOR s IN coalesce(subs, []) IF isfinite(s.wh)]"

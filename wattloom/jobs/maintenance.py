"""History table maintenance: upserting, backfilling, compacting and reprocessing readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit

from wattloom.functions.times import utc_date
from wattloom.functions.values import is_finite
from wattloom.operators import wide
from wattloom.operators.catalog import find_missing_layouts
from wattloom.operators.history import (
    find_new_readings,
    latest_readings,
    deduplicate_readings,
)
from wattloom.operators.loads import daily_energy, slot_loads
from wattloom.operators.messages import (
    filter_accepted,
    parse_readings,
    filter_rejected,
    drop_valid_payloads,
    valid_readings,
)
from wattloom.operators.skew import bounded_tasks
from wattloom.sources.tables import Partitioning, Table
from wattloom.sources.workspace import cached, materialize

DAILY_ENERGY_SCHEMA = (
    "building_id bigint, n_slots int, energy_wh double, refreshed boolean"
)


def upsert_readings(history: Table, readings: DataFrame) -> None:
    """Upsert readings into a date-partitioned history table, keeping the latest arrival per key.

    Only the affected date partitions are rewritten, and they are deduplicated by building and
    timestamp. The operation is idempotent.
    """

    def merge(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return latest_readings(existing.unionByName(updates, allowMissingColumns=True))

    history.upsert(readings, merge)


def merge_messages(
    history: Table, messages: DataFrame, layouts: DataFrame, rejects: Table
) -> None:
    """Upsert valid messages into a date-partitioned history table and quarantine the rest."""
    with bounded_tasks(messages):
        parsed = materialize(
            drop_valid_payloads(parse_readings(messages, layouts)), "parsed-messages"
        )
    upsert_readings(history, filter_accepted(parsed))
    quarantine_new_rejects(rejects, parsed)


def quarantine_new_rejects(rejects: Table, parsed: DataFrame) -> None:
    """Append malformed messages to `rejects`, skipping those already quarantined."""
    existing_ids = rejects.read().select("message_id").distinct()
    rejects.append(
        filter_rejected(parsed).join(existing_ids, "message_id", "left_anti")
    )


def append_missing(
    history: Table, candidates: DataFrame, label: str | None = None
) -> None:
    """Append candidates whose (building, timestamp) key is not in a partitioned history table.

    Existing rows are unchanged, and only the keys in the candidates' partitions are read.
    """
    if history.is_new():
        history.append(candidates, label)
        return
    with cached(candidates):
        history.append(
            find_new_readings(candidates, history.read_partitions_of(candidates)), label
        )


def backfill_from_exports(history: Table, exports: DataFrame) -> None:
    """Backfill missing readings from exports, keeping the latest file's last line for each key."""
    has_value = expr("gen IS NOT NULL OR array_max(subs.wh) IS NOT NULL")
    candidates = wide.parse_export_readings(exports).filter(has_value)
    deduplicated = deduplicate_readings(candidates, desc("export_id"), desc("line_no"))
    with bounded_tasks(exports):
        append_missing(history, deduplicated)


def compact_history(history: Table, source: DataFrame | None = None) -> None:
    """Rewrite a history table with deduplicated readings, from itself or from `source` if given.

    The old rows stay readable until the rewrite is complete.
    """
    history.rewrite(
        lambda existing: latest_readings(existing if source is None else source)
    )


def reprocess_unknown_buildings(
    rejects: Table, history: Table, layouts: DataFrame, exports: DataFrame
) -> int:
    """Move quarantined messages to the history table once an export header provides their layout.

    A recovered reading keeps its `message_id` and records the `export_id` its layout came from.
    Messages are removed from the quarantine only after they are written to the history table, so a
    failure between the two steps loses no data. Returns the number of messages moved.
    """
    new_layouts = find_missing_layouts(layouts, wide.export_layouts(exports))
    quarantined = rejects.read().filter("reason = 'unknown_building'").drop("reason")

    def read_recovered_ids() -> DataFrame:
        recovered = history.read().filter(
            "message_id IS NOT NULL AND export_id IS NOT NULL"
        )
        return recovered.select("message_id")

    reparsed = valid_readings(quarantined, materialize(new_layouts, "found-layouts"))
    with cached(reparsed.dropDuplicates(["message_id"])) as readings:
        n_recovered = readings.count()
        if n_recovered:
            history.append(
                readings.join(read_recovered_ids(), "message_id", "left_anti")
            )
            rejects.rewrite(
                lambda existing: existing.join(
                    read_recovered_ids(), "message_id", "left_anti"
                )
            )
    return n_recovered


def daily_energy_table(spark: SparkSession, path: str) -> Table:
    """Return the table of daily energy per building, partitioned by UTC date."""
    partitioning = Partitioning(
        "reading_date", "date", lambda: col("reading_date"), ("building_id",)
    )
    return Table(spark, path, DAILY_ENERGY_SCHEMA, partitioning)


def build_daily_energy(daily_table: Table, readings: DataFrame) -> None:
    """Compute the daily energy table from scratch."""
    daily_table.replace(
        daily_energy(slot_loads(readings)).withColumn("refreshed", lit(False))
    )


def refresh_daily_energy(
    daily_table: Table, history: DataFrame, new_readings: DataFrame
) -> None:
    """Recompute each (building, date) with a finite `gen` in `new_readings`; mark it `refreshed`.

    A correction replaces a 15-minute slot's load instead of adding to it, so those days are rebuilt
    from the union of `history` and `new_readings`. `history` may already include the new readings.
    """
    join_keys = ["building_id", "reading_date"]
    reading_date = utc_date("reading_ts")
    affected_keys = new_readings.filter(is_finite("gen")).select(
        "building_id", reading_date.alias("reading_date")
    )
    affected_keys = materialize(affected_keys.distinct(), "touched-days")
    affected_dates = daily_table.partitioning.values_in(affected_keys)
    history_date = (
        col("reading_date") if "reading_date" in history.columns else reading_date
    )
    affected_history = history.filter(history_date.isin(affected_dates))
    combined = affected_history.unionByName(new_readings, allowMissingColumns=True)
    affected_readings = combined.withColumn("reading_date", reading_date).join(
        affected_keys, join_keys, "left_semi"
    )
    daily_totals = daily_energy(slot_loads(affected_readings))
    daily_table.upsert(
        daily_totals.withColumn("refreshed", lit(True)),
        lambda existing, updates: existing.join(
            updates, join_keys, "left_anti"
        ).unionByName(updates),
    )

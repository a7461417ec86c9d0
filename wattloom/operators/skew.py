"""Joins and running aggregates that stay parallel under key skew."""

from collections.abc import Callable, Container, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from wattloom.functions.values import as_column
from wattloom.session import forced_settings
from wattloom.sources.workspace import cached, materialize

# Samples approximately the given fraction of rows. The result must include the join key.
Sampler = Callable[[float], DataFrame]

# A dimension join assigns a hot key this many salts per task's worth of rows.
_SALTS_PER_TASK = 4
_SAMPLES_PER_SALT = 50
_MIN_FRACTION = 1e-4
# A high estimate of stored row size. Underestimating the row count only makes the sample larger.
_ROW_BYTES = 64
# Approximate ratio of in-memory size to the compressed file size that estimates are based on.
_INFLATION = 4

# The minimum size of compressed text that justifies a task, and Spark's minimum file split size.
_MIN_TASK_BYTES = 640 << 10
_SPLIT_BYTES = 4 << 20

# Compressed readings expand about 15x in a task that sorts or groups them.
TASK_BYTES = 16 << 20
# The optimizer's default estimate for a source of unknown size.
_UNKNOWN_BYTES = 2**63 - 1
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Running aggregates use a few chunks per task slot, or one per file split, within these bounds.
MIN_CHUNK_ROWS = 2_000
_MAX_CHUNK_ROWS = 200_000
MAX_CHUNKS = 50_000
_CHUNKS_PER_TASK = 4
_SAMPLES_PER_CHUNK = 20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which assumes that filters keep every row."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the plan's sources. Joins do not inflate this estimate."""
    return sum(_source_bytes(df))


def _known_bytes(df: DataFrame) -> int:
    return sum(size for size in _source_bytes(df) if size < _UNKNOWN_BYTES)


def _source_bytes(df: DataFrame) -> list[int]:
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    ]


def task_count(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def _initial_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, which `bounded_tasks` scales with input size."""
    return int(
        spark.conf.get(
            _INITIAL_PARTITIONS, spark.conf.get("spark.sql.shuffle.partitions")
        )
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows stay within `spark.sql.autoBroadcastJoinThreshold`, with room to spare."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) * _INFLATION <= sql_conf.autoBroadcastJoinThreshold()


def bounded_tasks(
    df: DataFrame, shuffle_bytes: int | None = None
) -> AbstractContextManager:
    """Return a context manager that scales task count, not task size, with the input of `df`.

    Map-side aggregation holds a whole file split in memory if few keys repeat, so splits are capped
    at `TASK_BYTES`. Shuffles start with at least two partitions per split, which AQE coalesces up
    to the advisory partition size, or to `shuffle_bytes` if that is smaller.
    """
    return bounded_tasks_for_size(df.sparkSession, _known_bytes(df), shuffle_bytes)


def bounded_tasks_for_size(
    spark: SparkSession, n_bytes: int = 0, shuffle_bytes: int | None = None
) -> AbstractContextManager:
    """Like `bounded_tasks`, for an input of `n_bytes`. Without a size, only caps file splits."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limits = {"spark.sql.files.maxPartitionBytes": TASK_BYTES}
    if shuffle_bytes:
        limits["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = shuffle_bytes
    settings = {
        name: str(limit)
        for name, limit in limits.items()
        if parse_bytes(spark.conf.get(name)) > limit
    }

    partitions = min(2 * n_bytes // TASK_BYTES, MAX_CHUNKS)
    if partitions > _initial_shuffle_partitions(spark):
        settings[_INITIAL_PARTITIONS] = str(partitions)
    return forced_settings(spark, settings)


def repartition_small_input(df: DataFrame, n_bytes: int | None = None) -> DataFrame:
    """Repartition a small input across idle cores before parsing. Large inputs are unchanged.

    Spark splits files by size, but even a megabyte of compressed text is slow to parse.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = estimated_bytes(df) if n_bytes is None else n_bytes
    tasks = min(cores, n_bytes // _MIN_TASK_BYTES)
    return df.repartition(tasks) if tasks > 2 * (n_bytes // _SPLIT_BYTES + 1) else df


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: str,
    how: str = "left",
    sample: Sampler | None = None,
) -> DataFrame:
    """Join a batch of facts to a dimension that has one row per join key.

    The dimension is broadcast if it is small enough. Otherwise hot keys are detected by sampling
    the facts and salted in proportion to their frequency, using a hash of `spread_by` and the
    source partition ID. Only the dimension rows for hot keys are replicated. If the facts are
    expensive to compute, pass a cheaper key sampler as `sample`.
    """
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), key, how)
    hot_keys = None if facts.isStreaming else _find_hot_keys(facts, key, sample)
    if hot_keys is None:
        return facts.join(dimension, key, how)

    def with_salt_counts(df: DataFrame) -> DataFrame:
        return df.join(broadcast(hot_keys), col(key).eqNullSafe(col("_hot")), "left")

    salt_count = coalesce("_salts", lit(1))
    salt = pmod(xxhash64(spread_by, spark_partition_id()), salt_count)
    all_salts = explode(sequence(lit(0), salt_count - 1))
    salted_facts = (
        with_salt_counts(facts).withColumn("_salt", salt).drop(*hot_keys.columns)
    )
    replicated_dim = (
        with_salt_counts(dimension)
        .withColumn("_salt", all_salts)
        .drop(*hot_keys.columns)
    )
    return salted_facts.join(replicated_dim.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def _find_hot_keys(
    facts: DataFrame, key: str, sample: Sampler | None
) -> DataFrame | None:
    """Return the keys that need multiple salts, with the count in `_salts`, or None if none do.

    Key frequencies sum to one, so there are only a few hot keys per task. They are collected to the
    driver so that both sides of the join, and every retry, see the same keys.
    """
    spark = facts.sparkSession
    total_salts = _SALTS_PER_TASK * max(
        task_count(spark), _initial_shuffle_partitions(spark)
    )
    fraction = total_salts * _SAMPLES_PER_SALT * _ROW_BYTES / max(input_bytes(facts), 1)
    fraction = min(max(fraction, _MIN_FRACTION), 1.0)
    sampled = sample(fraction) if sample else facts.select(key).sample(fraction, seed=0)
    with cached(sampled.groupBy(key).count()) as counts:
        n_sampled = counts.agg(F.sum("count")).first()[0] or 0
        salt_count = ceil(
            col("count") / max(n_sampled / total_salts, _SAMPLES_PER_SALT)
        )
        hot_keys = counts.select(
            col(key).alias("_hot"), salt_count.alias("_salts")
        ).filter("_salts > 1")
        arrow_table = hot_keys.toArrow()
    return (
        spark.createDataFrame(arrow_table, hot_keys.schema)
        if arrow_table.num_rows
        else None
    )


def with_row_id(df: DataFrame) -> DataFrame:
    """Add `row_tag`, a hash of the Parquet file path and row index, to distinguish duplicate rows.

    The tag is stable across scans and retries. Running aggregates use it to split duplicates
    across chunks.
    """
    row_id = xxhash64("_metadata.file_path", "_metadata.row_index")
    return df.withColumn("row_tag", row_id)


def tiebreaker(df: DataFrame, *columns: str) -> Column:
    """Return an arbitrary but deterministic sort key: `row_tag`, or else a hash of `columns`."""
    return col("row_tag") if "row_tag" in df.columns else xxhash64(*columns)


def with_running_aggregates(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[Column | str],
    sums: dict[str, Column] | None = None,
    maxima: dict[str, Column] | None = None,
    group_size: str | None = None,
) -> DataFrame:
    """Add running sums and maxima, up to and including each row, within ordered groups.

    Equivalent to a window partitioned by `group_keys`, but no task has to sort a whole group. Large
    groups are range-partitioned into chunks, each chunk is aggregated independently, and the totals
    of preceding chunks are merged in afterwards. Sampling only determines the range bounds; the
    result is exact. The input is read twice: once for the sample and once for its single shuffle.

    `sums` expressions must not be null. `group_size` names an output column for the group's row
    count.
    """
    sums, maxima = sums or {}, maxima or {}
    sort_key = struct(
        *(as_column(column).alias(f"k{i}") for i, column in enumerate(order))
    )
    aggregates = {name: F.sum(value) for name, value in sums.items()}
    aggregates |= {name: F.max(value) for name, value in maxima.items()}

    bounds, max_bounds = _compute_range_bounds(df, group_keys, sort_key)
    chunked = (
        _with_chunk(df, bounds, max_bounds, group_keys, sort_key) if max_bounds else df
    )
    chunk_window = Window.partitionBy(*group_keys, *(["_chunk"] if max_bounds else []))
    running_window = chunk_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_exprs = {
        name: aggregate.over(running_window) for name, aggregate in aggregates.items()
    }
    if group_size:
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window_exprs[group_size] = count("*").over(full_window)
    partials = chunked.withColumns(window_exprs)
    if not max_bounds:
        return partials

    with bounded_tasks(df):
        partials = materialize(partials, "scanned-chunks")
    offsets = _compute_chunk_offsets(partials, group_keys, aggregates, sums)
    totals = {name: col(name) + coalesce(f"_carry.{name}", lit(0)) for name in sums}
    totals |= {name: greatest(name, f"_carry.{name}") for name in maxima}
    if group_size:
        totals[group_size] = coalesce("_carry._rows", group_size)
    with_offsets = partials.join(broadcast(offsets), [*group_keys, "_chunk"], "left")
    return with_offsets.withColumns(totals).drop("_chunk", "_is_cut", "_carry")


def with_row_number(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[Column | str],
    group_size: str | None = None,
) -> DataFrame:
    """Add a 1-based `row_no` within each ordered group. See `with_running_aggregates`."""
    return with_running_aggregates(
        df, group_keys, order, sums={"row_no": lit(1)}, group_size=group_size
    )


def is_percentile_rank(percent: Column | int, group_size: str) -> Column:
    """Return whether `row_no` is the percentile's nearest rank: max(ceil(percent * n / 100), 1)."""
    rank = call_function("div", col(group_size) * percent + 99, lit(100))
    return col("row_no") == greatest(rank, lit(1))


def _compute_range_bounds(
    df: DataFrame, group_keys: Sequence[str], key: Column
) -> tuple[DataFrame | None, int]:
    """Return each large group's sorted range bounds (`_cuts`) and the maximum count per group.

    There are at most about `MAX_CHUNKS` bounds regardless of input size. They are collected to the
    driver so that every later scan, and every retry, sees the same bounds.
    """
    spark = df.sparkSession
    n_chunks = max(task_count(spark) * _CHUNKS_PER_TASK, _known_bytes(df) // TASK_BYTES)
    n_chunks = min(n_chunks, MAX_CHUNKS)
    rows_per_chunk = input_bytes(df) / _ROW_BYTES / n_chunks
    rows_per_chunk = min(max(rows_per_chunk, MIN_CHUNK_ROWS), _MAX_CHUNK_ROWS)
    keys = df.select(*group_keys, key.alias("_key"))
    with cached(keys.sample(_SAMPLES_PER_CHUNK / rows_per_chunk, seed=0)) as sample:
        # Derive the step from the sample size, which reflects the actual row count.
        step = max(_SAMPLES_PER_CHUNK, sample.count() // n_chunks)
        row_number = F.row_number().over(
            Window.partitionBy(*group_keys).orderBy("_key")
        )
        bounds = (
            sample.withColumn("_place", row_number)
            .filter(col("_place") % step == 0)
            .groupBy(*group_keys)
            .agg(sort_array(collect_list("_key")).alias("_cuts"))
        )
        arrow_table = bounds.toArrow()
    if not arrow_table.num_rows:
        return None, 0
    return spark.createDataFrame(arrow_table, bounds.schema), max(
        map(len, arrow_table["_cuts"])
    )


def _with_chunk(
    df: DataFrame,
    bounds: DataFrame,
    max_bounds: int,
    group_keys: Sequence[str],
    key: Column,
) -> DataFrame:
    """Add `_chunk`, the count of the group's range bounds at or below `key`, by binary search."""
    df = df.join(broadcast(bounds), list(group_keys), "left").withColumn(
        "_chunk", lit(0)
    )
    chunk = col("_chunk")
    for power in reversed(range(max_bounds.bit_length())):
        step = 1 << power
        bound_reached = get("_cuts", chunk + (step - 1)) <= key
        df = df.withColumn("_chunk", when(bound_reached, chunk + step).otherwise(chunk))
    return df.withColumn("_is_cut", isnotnull("_cuts")).drop("_cuts")


def _compute_chunk_offsets(
    chunked: DataFrame,
    group_keys: Sequence[str],
    aggregates: dict[str, Column],
    sums: Container[str],
) -> DataFrame:
    """Compute each chunk's `_carry`: aggregates of preceding chunks and group row count (`_rows`).

    Only split groups need offsets, so there are at most two rows per range bound to broadcast.
    """
    group_window = Window.partitionBy(*group_keys)
    preceding_window = group_window.orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = struct(
        F.sum("_rows").over(group_window).alias("_rows"),
        *(
            (F.sum if name in sums else F.max)(name).over(preceding_window).alias(name)
            for name in aggregates
        ),
    )
    return (
        chunked.filter("_is_cut")
        .groupBy(*group_keys, "_chunk")
        .agg(
            count("*").alias("_rows"),
            *(agg.alias(name) for name, agg in aggregates.items()),
        )
        .select(*group_keys, "_chunk", offsets.alias("_carry"))
    )

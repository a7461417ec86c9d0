import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tests.builders import get_physical_plan, collect_sorted_rows
from wattloom.operators import skew, wide

N_ROWS = 60_000


@pytest.fixture(scope="module")
def lopsided(spark, tmp_path_factory):
    """Return a skewed DataFrame: one hot key holds two thirds of the rows, half of them duplicates."""
    path = str(tmp_path_factory.mktemp("skew") / "rows")
    spark.range(N_ROWS).selectExpr(
        "IF(id % 3 < 2, 0, id % 500) AS key",
        "IF(id % 3 = 0, 77, nullif(hash(id) % 1000, 5)) AS time",
        "IF(id % 3 = 0, 1, hash(id, 1) % 100) AS value",
    ).write.parquet(path)
    return skew.with_row_id(spark.read.parquet(path))


def max_partition_fraction(df):
    partition_counts_df = df.groupBy(spark_partition_id()).count()
    return partition_counts_df.agg(F.max("count") / F.sum("count")).first()[0]


@pytest.fixture
def plain_session(spark):
    """Return a session with many partitions, and with auto-broadcast joins and AQE disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    # Read materialized results back with the same partitioning they were written with.
    session.conf.set("spark.sql.files.minPartitionNum", "64")
    return session


def test_running_aggregates_match_window_functions(lopsided):
    order_cols = ["time", "row_tag"]
    value_col = col("value")
    result_df = skew.with_running_aggregates(
        lopsided, ["key"], order_cols, {"total": value_col}, {"most": value_col}, "size"
    )
    running_window = Window.partitionBy("key").orderBy(*order_cols)
    expected_df = lopsided.select(
        "*",
        F.sum(value_col).over(running_window),
        F.max(value_col).over(running_window),
        count("*").over(Window.partitionBy("key")),
    )
    assert "_carry" in get_physical_plan(result_df)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


def test_row_number_splits_hot_key_and_duplicates_across_partitions(
    plain_session, lopsided
):
    df = skew.with_row_id(plain_session.read.parquet(*lopsided.inputFiles()))
    numbered_df = skew.with_row_number(df, ["key"], ["time", "row_tag"])
    assert max_partition_fraction(numbered_df.filter("row_no > 0")) < 0.25


def test_small_groups_are_not_split(spark):
    df = spark.range(20_000).selectExpr("id % 5000 AS key", "id")
    assert "Join" not in get_physical_plan(skew.with_row_number(df, ["key"], ["id"]))


def test_join_broadcasts_small_dimension_and_salts_large_dimension(
    spark, plain_session
):
    def build_join(session):
        fact_df = session.range(N_ROWS).selectExpr(
            "IF(id % 3 < 2, 0, id % 500) AS key", "id"
        )
        dimension_df = session.range(400).selectExpr("id AS key", "id * 2 AS label")
        return skew.join_dimension(fact_df, dimension_df, "key", spread_by="id")

    assert "BroadcastHashJoin" in get_physical_plan(build_join(spark))
    assert "SortMergeJoin" in get_physical_plan(build_join(plain_session))
    assert collect_sorted_rows(build_join(spark)) == collect_sorted_rows(
        build_join(plain_session)
    )
    assert max_partition_fraction(build_join(plain_session)) < 0.2
    assert not skew.fits_broadcast(spark.range(10**9))


def test_join_salts_only_hot_keys_and_scales_with_shuffle_partitions(plain_session):
    plain_session.conf.set("spark.sql.shuffle.partitions", "256")
    fact_df = plain_session.range(N_ROWS).selectExpr(
        "IF(id % 3 < 2, 0, id) AS key", "id"
    )
    dimension_df = plain_session.range(N_ROWS).selectExpr("id AS key")
    assert collect_sorted_rows(skew._find_hot_keys(fact_df, "key", None), "_hot") == [
        (0,)
    ]
    assert (
        max_partition_fraction(
            skew.join_dimension(fact_df, dimension_df, "key", spread_by="id")
        )
        < 0.015
    )


def test_row_number_scans_input_twice(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(N_ROWS).selectExpr("0 AS key", "id")
    numbered_df = skew.with_row_number(
        df.mapInArrow(count_rows, df.schema), ["key"], ["id"]
    )
    assert numbered_df.filter("row_no = id + 1").count() == N_ROWS
    assert rows_read.value == 2 * N_ROWS


def test_file_metadata_join_spreads_large_file_across_partitions(plain_session):
    lines_df = plain_session.range(N_ROWS).selectExpr("7L AS file_id", "id AS line_no")
    headers_df = plain_session.range(10).selectExpr("id AS file_id", "id AS width")
    joined_df = wide.join_file_metadata(lines_df, headers_df)
    assert joined_df.filter("width = 7").count() == N_ROWS
    assert max_partition_fraction(joined_df) < 0.2

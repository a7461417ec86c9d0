import pytest
from pyspark.sql.functions import col, explode

from tests.builders import (
    DAY,
    make_timestamp,
    make_df,
    layout,
    reading,
    collect_sorted_rows,
)
from wattloom.functions.times import as_utc
from wattloom.operators import messages
from wattloom.operators.catalog import catalog_to_layouts, with_added_meters
from wattloom.operators.reshape import meter_values, unified_history
from wattloom.plans.registry import QUERIES
from wattloom.sources.dataset import Dataset
from wattloom.sources.topics import to_messages, from_kafka_records

T = f"{DAY} 00:00:00"


@pytest.fixture
def layouts(spark):
    catalog = [layout(1, "Sub_14", "Sub_1"), layout(3)]
    return catalog_to_layouts(make_df(spark, "building_layouts", catalog))


def topic(spark, *payloads):
    encoded = [p.encode() if isinstance(p, str) else p for p in payloads]
    return make_df(
        spark,
        "meter_messages",
        [(n, make_timestamp("00:00"), p) for n, p in enumerate(encoded)],
    )


def test_values_map_by_position_and_missing_values_are_null(spark, layouts):
    messages_df = topic(spark, f"{T},1,90.5,20.0,3.0\r\n", f"{T},01,,7", f"{T},3,4")
    assert collect_sorted_rows(
        messages.valid_readings(messages_df, layouts), "building_id", "gen", "subs"
    ) == [
        (1, None, [{"meter": "Sub_14", "wh": 7.0}, {"meter": "Sub_1", "wh": None}]),
        (1, 90.5, [{"meter": "Sub_14", "wh": 20.0}, {"meter": "Sub_1", "wh": 3.0}]),
        (3, 4.0, []),
    ]


def test_parses_full_and_partial_messages_with_utc_offset(spark):
    catalog = [layout(1, "Sub_1", "Sub_14"), layout(2, "Sub_1", "Sub_3")]
    messages_df = topic(
        spark,
        "2017-03-31T20:00:00-04:00,1,6443.0,1941.0,40.0",
        "2017-03-31T20:00:00-04:00,2,5397.0,2590.0",
    )
    layouts_df = catalog_to_layouts(make_df(spark, "building_layouts", catalog))
    history_df = unified_history(
        messages.valid_readings(messages_df, layouts_df), layouts_df
    )
    assert history_df.columns == [
        "reading_ts",
        "building_id",
        "Gen",
        "Sub_1",
        "Sub_3",
        "Sub_14",
    ]
    assert collect_sorted_rows(history_df) == [
        (as_utc("2017-04-01"), 1, 6443.0, 1941.0, None, 40.0),
        (as_utc("2017-04-01"), 2, 5397.0, 2590.0, None, None),
    ]


def test_malformed_message_gets_first_matching_reject_reason(spark, layouts):
    # Synthetic payloads, deliberately malformed for this test.
    expected_reasons = {
        b"\xff": "bad_encoding",
        None: "bad_encoding",
        "": "bad_timestamp",
        "6443,9,x": "bad_timestamp",
        T: "unknown_building",
        f"{T},0,x": "unknown_building",
        f"{T},3,x,": "too_many_fields",
        f"{T},1,Gen,Sub_14": "bad_value",
        f"{T},1,1.0,NaN": "bad_value",
    }
    parsed_df = messages.parse_readings(topic(spark, *expected_reasons), layouts)
    assert collect_sorted_rows(parsed_df, "message_id", "reason") == list(
        enumerate(expected_reasons.values())
    )


def test_added_meter_applies_from_its_effective_time(spark, layouts):
    additions_df = make_df(
        spark, "layout_additions", [(1, 3, make_timestamp("01:00"), "Sub_5")]
    )
    messages_df = topic(spark, f"{T},3,1,2", f"{DAY} 01:00:00,3,1,2", f"{T},3,1")
    parsed_df = messages.parse_readings(
        messages_df, with_added_meters(layouts, additions_df)
    )
    assert collect_sorted_rows(parsed_df, "message_id", "reason", "subs") == [
        (0, "too_many_fields", None),
        (1, None, [{"meter": "Sub_5", "wh": 2.0}]),
        (2, None, []),
    ]


def test_encoding_follows_layout_and_preserves_empty_fields(spark, layouts):
    readings = [
        reading(1, make_timestamp("00:00:00.25"), float("nan"), Sub_1=3.0, Sub_9=9.0),
        reading(2, make_timestamp("00:00"), 1.0),
    ]
    lines_df = messages.encode_readings(
        make_df(spark, "meter_readings", readings), layouts
    )
    assert collect_sorted_rows(lines_df.filter("has_layout"), "line") == [
        (f"{T}.250000,1,,,3.0",)
    ]


def test_readings_round_trip_through_encode_and_parse(spark, small_data):
    dataset = Dataset(spark, small_data)
    lines_df = messages.encode_readings(dataset.readings(), dataset.layouts()).filter(
        "has_layout"
    )
    messages_df = to_messages(lines_df, col("reading_ts"), ["line"]).select(
        "message_id", "payload"
    )
    registered_df = dataset.layouts().select(
        "building_id", explode("meters").alias("meter")
    )
    expected_df = meter_values(dataset.readings()).join(
        registered_df, ["building_id", "meter"]
    )

    columns = ["building_id", "reading_ts", "meter", "wh"]
    parsed_df = meter_values(messages.valid_readings(messages_df, dataset.layouts()))
    assert collect_sorted_rows(parsed_df, *columns) == collect_sorted_rows(
        expected_df, *columns
    )


def test_means_round_trip_without_precision_loss(spark, awkward_data):
    means_df = messages.valid_means(
        Dataset(spark, awkward_data).messages("mean_messages")
    )
    encoded_df = QUERIES["encode_averages"](spark, awkward_data)
    parsed_df = messages.valid_means(
        encoded_df.withColumn("payload", col("line").cast("binary"))
    )
    columns = ["message_id", "window_start", "building_id", "gen_mean"]
    assert collect_sorted_rows(parsed_df, *columns) == collect_sorted_rows(
        means_df, *columns
    )


def test_kafka_message_ids_are_unique_across_partitions(spark):
    records_df = spark.createDataFrame(
        [(0, 5, make_timestamp("00:00"), b"a"), (1, 5, make_timestamp("00:01"), b"b")],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    assert collect_sorted_rows(from_kafka_records(records_df)) == [
        (5, make_timestamp("00:00"), b"a"),
        (2**48 + 5, make_timestamp("00:01"), b"b"),
    ]

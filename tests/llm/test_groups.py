import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.llm.corpus import collect_multiset
from wattloom.llm import components
from wattloom.llm.groups import skew_join_groups
from wattloom.llm.shared_files import with_stable_partition_ids


def test_skew_join_spreads_identical_hot_key_rows_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = session.range(0, 9_000, 1, 32).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    joined_df = skew_join_groups(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "count", "key"
    )
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*"), F.sum("count"))
        .collect()
    )
    assert sum(row[2] for row in partition_stats) == 3_000**2 + 6_000
    assert max(row[1] for row in partition_stats) < 1_000


def test_path_and_star_components_merge_across_partitions(without_broadcast):
    path = random.Random(0).sample(range(-200, 200), 400)
    pairs = [*zip(path, path[1:]), *((5_000, leaf) for leaf in range(1_000, 1_300))]
    edges = pa.table({"node": list(map(max, pairs)), "parent": list(map(min, pairs))})
    result = components.connected_components(without_broadcast.createDataFrame(edges))
    star = [5_000, *range(1_000, 1_300)]
    assert set(collect_multiset(result)) == {(node, -200) for node in path} | {
        (node, 1_000) for node in star
    }


def test_spanning_forest_preserves_connectivity_across_flushes(monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 8)
    pairs = [(np.arange(n, n + 5), np.arange(n + 1, n + 6)) for n in range(0, 50, 5)]
    batches = list(components.build_spanning_forest(pairs))
    assert len(batches) > 1
    monkeypatch.undo()
    (merged,) = components.build_spanning_forest(
        (b[0].to_numpy(), b[1].to_numpy()) for b in batches
    )
    assert merged.to_pydict() == {"node": list(range(1, 51)), "parent": [0] * 50}


def test_partition_ids_are_stable_when_file_splits_change(spark, tmp_path):
    session = spark.newSession()
    session.range(0, 600, 1, 6).write.parquet(str(tmp_path / "rows"))
    df = with_stable_partition_ids(session.read.parquet(str(tmp_path / "rows")))
    before = collect_multiset(df, "id", "part")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    assert len({partition_id for _, partition_id in before}) > 1
    assert collect_multiset(df, "id", "part") == before

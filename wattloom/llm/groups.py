"""Skew-tolerant joins between rows and their groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from wattloom.operators.skew import fits_broadcast, task_count

_MEMBERS_PER_SALT = 64
_SALTS_PER_TASK = 4


def compute_num_partitions(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Return a partition count that uses every core and keeps each task within `rows_per_task`."""
    return max(spark.sparkContext.defaultParallelism, -(-n_rows // rows_per_task))


def skew_join_groups(
    members: DataFrame,
    groups: DataFrame,
    join_keys: list[str],
    size_col: str,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join each member to its group. `groups` is a materialized table with sizes in `size_col`.

    `groups` is broadcast if it fits. Otherwise the largest groups are salted in proportion to their
    size, using a hash of each member's `salt_by` column and partition id. The list of skewed groups
    has only a few entries per task, so it can be broadcast, and any group not on it is too small to
    overload a task.
    """
    if fits_broadcast(groups):
        return members.join(broadcast(groups), join_keys, how)
    max_salts = _SALTS_PER_TASK * task_count(members.sparkSession)
    n_salts = least(ceil(F.max(size_col) / _MEMBERS_PER_SALT), lit(max_salts))
    skewed_groups = (
        groups.filter(col(size_col) > _MEMBERS_PER_SALT)
        .select(xxhash64(*join_keys).alias("_group"), size_col)
        .orderBy(desc(size_col), "_group")
        .limit(max_salts)
        .groupBy("_group")
        .agg(n_salts.alias("_salts"))
    )

    def with_salt_counts(df: DataFrame) -> DataFrame:
        return df.join(
            broadcast(skewed_groups), xxhash64(*join_keys) == col("_group"), "left"
        )

    salt_count = coalesce("_salts", lit(1))
    member_salt = pmod(xxhash64(salt_by, spark_partition_id()), salt_count)
    exploded_salts = explode(sequence(lit(0), salt_count - 1))
    salted_members = with_salt_counts(members).select(
        *members.columns, member_salt.alias("_salt")
    )
    replicated_groups = with_salt_counts(groups).select(
        *groups.columns, exploded_salts.alias("_salt")
    )
    return salted_members.join(
        replicated_groups.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")

"""Small test corpora and naive reference implementations for verifying the operators."""

import random
from collections import Counter
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "part row row_hash row_no score verdict result length start offset sequence_id fingerprint "
    "keep_id term position copy_no id_or_zero n_lines kinds host wrapper _salt"
).split()


def prose(seed: int, n_words: int) -> str:
    """Generate synthetic text whose word sequence is unique to `seed`."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ja ke li mo nu pa re si to vu".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n"),
    (903, "Üñí 😀 İstanbul ß 漢字。\x00 <|endoftext|>"),
    (None, prose(904, 30)),
    (None, None),
    (905, prose(905, 30)),
    (905, prose(905, 30)),
    (905, prose(906, 30)),
    (-(2**63), prose(907, 40_000)),
]


def documents(spark, rows: list[tuple], n_partitions: int = 3) -> DataFrame:
    """Create a `(doc_id, text)` DataFrame with extra columns to expose name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": i, "text": text} for i, text in rows], schema
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(n_partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return Counter(tuple(row.values()) for row in table.to_pylist())


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    records = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(record.values()) for record in records]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def brute_force_components(nodes, has_edge) -> dict:
    """Map each distinct node to the label of its connected component."""
    labels = {node: index for index, node in enumerate(dict.fromkeys(nodes))}
    for left, right in combinations(labels, 2):
        if labels[left] != labels[right] and has_edge(left, right):
            old, new = labels[right], labels[left]
            labels = {
                node: new if label == old else label for node, label in labels.items()
            }
    return labels


def bitwise_majority(hashes: list[int]) -> int:
    votes = (
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    )
    return sum(vote << bit for bit, vote in enumerate(votes))


def id_order(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0

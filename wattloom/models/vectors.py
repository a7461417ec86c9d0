"""Helpers for processing short vectors in array columns with NumPy, one Arrow batch at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.types import StructType


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix with one vector per row."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of `left` and `right`."""
    # Shift to a nearby origin to avoid catastrophic cancellation for small distances.
    left, right = left - right[0], right - right[0]
    distances = left @ (-2 * right.T)
    distances += (right**2).sum(axis=1)
    distances += (left**2).sum(axis=1)[:, None]
    return np.maximum(distances, 0, out=distances)


def assemble_vectors(df: DataFrame, key: Sequence[str], length: int) -> DataFrame:
    """Pivot `value` into one `vector` per key, indexed by `place`. Missing entries are null."""
    entries = ", ".join(
        f"max(IF(place = {index}, value, NULL))" for index in range(length)
    )
    return df.groupBy(*key).agg(expr(f"array({entries})").alias("vector"))


def normalize_to_shapes(vectors: DataFrame) -> DataFrame:
    """Replace each `vector` with its mean, `mean_wh`, and its L2-normalized form, `shape`.

    Vectors that contain a null or are all zeros cannot be normalized and are dropped.
    """

    def compute_mean_and_shape(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
        return matrix.mean(axis=1), scaled / np.linalg.norm(
            scaled, axis=1, keepdims=True
        )

    valid = vectors.filter(
        "forall(vector, x -> x IS NOT NULL) AND exists(vector, x -> x != 0)"
    )
    normalized = with_computed_columns(
        valid, "vector", compute_mean_and_shape, "mean_wh double, shape array<double>"
    )
    return normalized.drop("vector")


def with_computed_columns(
    df: DataFrame,
    column: str,
    compute: Callable[[np.ndarray], Sequence[np.ndarray]],
    schema: str,
) -> DataFrame:
    """Add the columns in `schema`, which `compute` derives from a matrix of vectors."""
    added_schema = StructType.fromDDL(schema)

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, values in zip(
                added_schema.names, compute(as_matrix(batch[column])), strict=True
            ):
                batch = batch.append_column(name, as_arrow(values))
            yield batch

    return df.mapInArrow(
        append_columns, StructType(df.schema.fields + added_schema.fields)
    )


def as_arrow(values: np.ndarray) -> pa.Array:
    """Convert `values` to an Arrow array. A matrix becomes a list array with one list per row."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def sum_vector_summaries(
    df: DataFrame,
    column: str,
    summarize: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum a fixed-size summary over all vectors. Only the sum is collected to the driver."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (summarize(as_matrix(batch[column])) for batch in batches), np.zeros(shape)
        )
        yield pa.record_batch({"place": np.arange(total.size), "total": total.ravel()})

    partial_sums = df.select(column).mapInArrow(
        sum_partition, "place bigint, total double"
    )
    totals = sorted(partial_sums.groupBy("place").sum("total").collect())
    return (
        np.array([total for _, total in totals]).reshape(shape)
        if totals
        else np.zeros(shape)
    )


def mean_and_scatter(
    df: DataFrame, column: str, length: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the vector count, mean and scatter matrix (sum of outer products of deviations)."""

    def compute_gram_matrix(matrix: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(matrix)), matrix])
        return augmented.T @ augmented

    sums = sum_vector_summaries(
        df, column, compute_gram_matrix, (length + 1, length + 1)
    )
    count = int(sums[0, 0])
    mean = sums[0, 1:] / max(count, 1)
    return count, mean, sums[1:, 1:] - count * np.outer(mean, mean)


def deterministic_sample(
    df: DataFrame, key: Sequence[str], n_rows: int, size: int
) -> pa.Table:
    """Sample at most `size` of the `n_rows` rows by key hash, independent of partitioning."""
    uniform_hash = xxhash64(*key) / 2.0**64 + 0.5
    candidates = df.filter(uniform_hash <= 2 * size / max(n_rows, 1))
    return candidates.orderBy(uniform_hash, *key).limit(size).toArrow()

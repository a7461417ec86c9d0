"""Apply a sequential NumPy function to each building's rows."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_buildings(
    df: DataFrame, order_by: str, func: Callable[..., Sequence], schema: str
) -> DataFrame:
    """Call `func` per building, passing its other columns by keyword as arrays in `order_by` order.

    `func` returns the columns of `schema`, with NaN representing null. The caller must first
    reduce `df` to a bounded number of rows per building.

    Equivalent to `applyInArrow`, but with many buildings per Arrow batch. The overhead of one batch
    per building would exceed the cost of the computation itself.
    """
    result_type = StructType.fromDDL(f"building_id bigint, {schema}")
    result_schema = to_arrow_schema(result_type)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_building(batches):
            columns = {name: table[name].to_numpy() for name in table.column_names}
            ids, starts = np.unique(columns.pop("building_id"), return_index=True)
            results = [
                func(**{name: values[start:stop] for name, values in columns.items()})
                for start, stop in pairwise([*starts, len(table)])
            ]
            output_ids = np.repeat(ids, [len(result[0]) for result in results])
            outputs = [
                pa.array(np.concatenate(parts), from_pandas=True)
                for parts in zip(*results)
            ]
            yield pa.record_batch(
                [output_ids, *outputs], names=result_schema.names
            ).cast(result_schema)

    sorted_df = df.repartition("building_id").sortWithinPartitions(
        "building_id", order_by
    )
    return sorted_df.mapInArrow(process_partition, result_type)


def _rebatch_by_building(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables so that no building spans multiple tables."""
    buffered, buffered_id = [], None
    for batch in batches:
        ids = batch["building_id"].to_numpy()
        last_start = int(ids.searchsorted(ids[-1]))
        if ids[-1] != buffered_id and (buffered or last_start):
            yield pa.Table.from_batches([*buffered, batch.slice(0, last_start)])
            buffered = []
        buffered.append(batch.slice(last_start))
        buffered_id = ids[-1]
    if buffered:
        yield pa.Table.from_batches(buffered)

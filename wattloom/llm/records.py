"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

Directory layout of a record set:

    records/<shard>.rec   one record per document, sorted by doc_id within and across shards
    index/                Parquet: each record's doc_id, shard, offset, size and token count
    shards/               Parquet, written last: the number of tokens before each shard

All numbers are little-endian. The record format is

    uint64 length | uint32 checksum of the length | payload | uint32 checksum of the payload

and the payload is `int64 doc_id | bool has_id | uint8 bytes per id (2 or 4) | ids`. Checksums are
masked CRC-32s (rotated and offset), so that CRCs embedded in the data do not weaken them.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wattloom.llm.batches import SLICE_BYTES, slice_text_batches
from wattloom.llm.documents import select_id_and_text, row_hash
from wattloom.llm.groups import skew_join_groups
from wattloom.llm.shared_files import open_folder
from wattloom.llm.tokenizer import (
    ID_TYPE,
    Encoder,
    Encoding,
    ids_field,
    ids_value,
    worker_encoder,
)
from wattloom.session import default_settings
from wattloom.sources import files

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_HEADER_BYTES = _LENGTH_BYTES + _CHECKSUM_BYTES
_PAYLOAD_HEADER_FORMAT = "<q?B"
_MASK_OFFSET = 0xA282EAD8

_INDEX_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "shard": pa.string(),
        "offset": pa.int64(),
        "n_bytes": pa.int64(),
        "n_tokens": pa.int64(),
        "start_in_shard": pa.int64(),
    }
)
_SHARDS_SCHEMA = "shard string, n_records long, shard_start long"
_POSITIONS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64()}
)


class CorruptRecordError(ValueError):
    """Raised when a record is truncated, fails a checksum or does not match its index entry."""


def write_records(
    documents: DataFrame, folder: str, encoding: Encoding, shard_bytes: int = 256 << 20
) -> None:
    """Tokenize every document and write a record set to a new directory shared by all executors.

    Each shard is committed by a rename once complete. Task retries are idempotent: they write the
    same bytes under the same names. A new shard starts once the current one reaches `shard_bytes`.

    Null or empty text produces only the end token, and long text is never truncated. Null doc ids
    sort last. Every row gets a record, including duplicates; rows that share a doc id are ordered
    by a hash of their text. Empty input produces an empty record set.
    """
    spark = documents.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_folder(spark, f"{folder}/records")
    write = partial(
        _write_shards, files.qualify_path(spark, folder), encoding, shard_bytes
    )

    # Including the source partition id lets range partitioning split long runs of identical rows.
    sort_keys = [asc_nulls_last("doc_id"), "row_hash", "source"]
    sorted_docs = (
        select_id_and_text(documents, valid=True)
        .select("*", row_hash(), spark_partition_id().alias("source"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text", spark_partition_id().alias("part"))
    )
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_start = coalesce(F.sum("n_tokens").over(preceding_shards), lit(0))
    with default_settings(spark):
        sorted_docs.mapInArrow(write, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
            f"{folder}/index"
        )
        shard_totals = (
            _read_index_table(spark, folder)
            .groupBy("shard")
            .agg(count("*").alias("n_records"), F.sum("n_tokens").alias("n_tokens"))
        )
        shards = shard_totals.select(
            "shard", "n_records", shard_start.alias("shard_start")
        )
        with files.publishing(spark, f"{folder}/shards") as staging_path:
            shards.write.parquet(staging_path)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's `doc_id`, `shard`, `offset`, `n_bytes`, `n_tokens` and `start`.

    `start` is the record's token offset across all shards.
    """
    index = _read_index_table(spark, folder)
    shards = _read_shards_table(spark, folder)
    start = (col("shard_start") + col("start_in_shard")).alias("start")
    joined = skew_join_groups(index, shards, ["shard"], "n_records", "offset")
    return joined.select("doc_id", "shard", "offset", "n_bytes", "n_tokens", start)


def read_records(
    spark: SparkSession,
    folder: str,
    shuffle_seed: int | None = None,
    as_checksum: bool = False,
) -> DataFrame:
    """Read and validate every record as `doc_id`, `start`, `n_tokens` and `token_ids` (uint32).

    Records are returned in stored order, or in random order if `shuffle_seed` is set. Only index
    entries are shuffled; each task then fetches its records by offset. A corrupt record fails the
    job. With `as_checksum`, the token ids are replaced by their checksum, `ids_crc32`.
    """
    sort_keys = (
        ["start"] if shuffle_seed is None else [xxhash64("start", lit(shuffle_seed))]
    )
    n_partitions = max(_read_shards_table(spark, folder).count(), 1)
    entries = read_index(spark, folder).repartitionByRange(n_partitions, *sort_keys)
    fetch = partial(_fetch_records, files.qualify_path(spark, folder), as_checksum)
    schema = from_arrow_schema(_POSITIONS_SCHEMA.append(ids_field(as_checksum)))
    return entries.sortWithinPartitions(*sort_keys).mapInArrow(fetch, schema)


def scan_shard(stream: BinaryIO) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield each `(doc_id, ids)` in a shard sequentially, without using the index."""
    while header := stream.read(_HEADER_BYTES):
        yield parse_record(
            header + stream.read(_parse_payload_length(header) + _CHECKSUM_BYTES)
        )


def serialize_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize a doc id and its token ids as a binary record."""
    bytes_per_id = 2 if ids.max(initial=0) < 1 << 16 else 4
    header = struct.pack(
        _PAYLOAD_HEADER_FORMAT, doc_id or 0, doc_id is not None, bytes_per_id
    )
    payload = header + ids.astype(f"<u{bytes_per_id}").tobytes()
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def parse_record(record: bytes) -> tuple[int | None, np.ndarray]:
    """Verify both checksums of a record and return its `(doc_id, ids)`."""
    payload = record[_HEADER_BYTES:-_CHECKSUM_BYTES]
    if len(payload) != _parse_payload_length(record) or not record.endswith(
        _masked_checksum(payload)
    ):
        raise CorruptRecordError("a record's payload is damaged")
    doc_id, has_id, bytes_per_id = struct.unpack_from(_PAYLOAD_HEADER_FORMAT, payload)
    ids = np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=struct.calcsize(_PAYLOAD_HEADER_FORMAT)
    )
    return doc_id if has_id else None, ids.astype(ID_TYPE)


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    masked = ((crc >> 15 | crc << 17) + _MASK_OFFSET) & 0xFFFFFFFF
    return masked.to_bytes(_CHECKSUM_BYTES, "little")


def _parse_payload_length(record: bytes) -> int:
    length = record[:_LENGTH_BYTES]
    if record[_LENGTH_BYTES:_HEADER_BYTES] != _masked_checksum(length):
        raise CorruptRecordError("a record's length is damaged")
    return int.from_bytes(length, "little")


def _read_index_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def _read_shards_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards")


def _assign_records_to_shards(
    encoder: Encoder, shard_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[str, bytes, tuple]]:
    """Yield the shard name, serialized record and index entry for each document."""
    shard_no = byte_offset = token_offset = 0
    for batch in slice_text_batches(batches):
        partition_id = batch["part"][0].as_py()
        ids, bounds = encoder.encode(batch["text"])
        for doc_id, (start, end) in zip(
            batch["doc_id"].to_pylist(), pairwise(bounds.tolist())
        ):
            if byte_offset >= shard_bytes:
                shard_no = shard_no + 1
                byte_offset = 0
                token_offset = 0
            shard = f"{partition_id:07d}-{shard_no:07d}.rec"
            record = serialize_record(doc_id, ids[start:end])
            yield shard, record, (
                doc_id,
                shard,
                byte_offset,
                len(record),
                end - start,
                token_offset,
            )
            byte_offset = byte_offset + len(record)
            token_offset = token_offset + end - start


def _write_shards(
    folder: str, encoding: Encoding, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    filesystem, path = open_folder(f"{folder}/records")
    records = _assign_records_to_shards(
        worker_encoder(encoding), shard_bytes, chain([first_batch], batches)
    )
    for shard, shard_records in groupby(records, itemgetter(0)):
        staging_path = files.new_staging_path(path)
        entries = []
        with filesystem.open_output_stream(staging_path, buffer_size=1 << 20) as stream:
            for _, record, entry in shard_records:
                stream.write(record)
                entries.append(entry)
        filesystem.move(staging_path, f"{path}/{shard}")
        yield _to_record_batch(entries, _INDEX_SCHEMA)


def _fetch_records(
    folder: str, as_checksum: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = _POSITIONS_SCHEMA.append(ids_field(as_checksum))
    filesystem, path = open_folder(f"{folder}/records")
    index_entries = (entry for batch in batches for entry in batch.to_pylist())
    rows, n_bytes = [], 0
    for shard, shard_entries in groupby(index_entries, itemgetter("shard")):
        with filesystem.open_input_file(f"{path}/{shard}") as file:
            for entry in shard_entries:
                doc_id, ids = parse_record(
                    file.read_at(entry["n_bytes"], entry["offset"])
                )
                if (doc_id, len(ids)) != (entry["doc_id"], entry["n_tokens"]):
                    raise CorruptRecordError(
                        f"the index does not describe shard {shard}"
                    )
                rows.append(
                    (doc_id, entry["start"], len(ids), ids_value(ids, as_checksum))
                )
                n_bytes += ids.nbytes
                if n_bytes > SLICE_BYTES:
                    yield _to_record_batch(rows, schema)
                    rows, n_bytes = [], 0
    if rows:
        yield _to_record_batch(rows, schema)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [list(column) for column in zip(*rows, strict=True)], schema=schema
    )

"""Similar-line clustering: SimHash and MinHash LSH candidates, verified by edit distance.

Split a fingerprint into k + m blocks. Two fingerprints within Hamming distance k match in at least
m blocks, so they share a bucket in one of the tables keyed by m blocks (Manku, Jain and Das Sarma,
2007). m grows with the corpus to keep buckets small; it does not affect which pairs are found.
A few edits often change a SimHash by more than k bits, so lines that share a MinHash band are also
checked, regardless of their SimHash distance.

Candidates are selected from fingerprints alone, so text is loaded only for lines with a close
match in their bucket. Large candidate buckets are split into slices, which are first verified
independently. That connects most of a large component. Only lines outside a bucket's largest
component then probe its other slices.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property, partial
from itertools import chain, combinations, count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from wattloom.llm.batches import (
    coalesce_batches,
    lengths_to_bounds,
    to_byte_strings,
    iter_with_memory_cleanup,
    run_bounds,
)
from wattloom.llm.components import LINKS, connected_components, build_spanning_forest
from wattloom.llm.edit_distance import are_similar, are_similar_batch
from wattloom.llm.groups import skew_join_groups, compute_num_partitions
from wattloom.llm.line_bands import WordScan, assign_band_buckets
from wattloom.llm.minhash import Banding, mix64, rehash_by_occurrence
from wattloom.llm.shards import (
    PACKED_SCHEMA,
    repartition_by_shard,
    pack,
    choose_shard_count,
    unpack,
)
from wattloom.llm.shared_files import Mailboxes
from wattloom.llm.simhash import hamming_distances
from wattloom.sources.workspace import materialize

_SUSPECTS = "bucket long, line_id long, simhash long"
# A line's weight grows by one per this many bytes, bounding both a slice's text size and row count.
_BYTES_PER_WEIGHT = 4096
_ROWS_PER_STEP = 64
_MOST_LISTED_PAIRS = 1 << 20
# Enumerating one pair costs about as much as this many comparisons in a distance matrix.
_LISTING_COST = 8
# Slices with few lines or short lines are verified together by enumerating their pairs.
_FEW_LINES = 8
_SHORT_LINE_BYTES = 1024
_VOCABULARY_BITS = 512
_PLACED_BYTES = 2 << 20
_VERIFIED_BYTES = 6 << 20
_VERIFIED_PER_TASK = 50_000
# Bucket sizes in slices: the target average, and the largest whose fingerprints one task compares.
_USUAL_BUCKET = 2
_LARGEST_SCREENED = 32
_BINS_PER_WORD = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity thresholds, target recall and the number of lines a task holds in memory.

    Only `min_similarity` defines a match. Similar lines are always compared if their SimHashes are
    within `max_distance`, and even borderline matches are compared with probability `min_recall`.
    """

    max_distance: int = 5
    min_similarity: float = 0.8
    slice_lines: int = 1024
    min_recall: float = 0.9


def find_candidates(
    lines: DataFrame, scan_words: WordScan, likeness: SimilarityConfig
) -> DataFrame:
    """Return the lines to compare, as a materialized table of `bucket`, `line_id` and `simhash`.

    `lines` is a materialized table of distinct lines with `simhash` and a non-negative `line_id`.
    """
    candidates = _find_simhash_candidates(lines, likeness).unionByName(
        _find_minhash_candidates(lines, scan_words, likeness)
    )
    return materialize(candidates, "suspect-lines")


def cluster_similar_lines(
    lines: DataFrame,
    candidates: DataFrame,
    scan_words: WordScan,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Return the connected components (`node`, `root`) of similar lines, identified by `line_id`.

    `lines` is a materialized table of the lines in `candidates`, with their `n_bytes`. Only the
    `words` of these lines are materialized and shuffled.
    """
    texts = materialize(
        scan_words(lines, _normalize_whitespace, "line_id long, words binary"),
        "line-texts",
    )

    def find_verified_links(rows: DataFrame) -> DataFrame:
        total_weight = rows.agg(F.sum("weight")).first()[0] or 0
        n_tasks = compute_num_partitions(
            rows.sparkSession, total_weight, _VERIFIED_PER_TASK
        )
        keyed = rows.join(texts.hint("merge"), "line_id").select(
            xxhash64("bucket", "slice").alias("key"),
            "visits",
            "line_id",
            "simhash",
            "words",
        )
        ordered = keyed.repartition(n_tasks, "key").sortWithinPartitions(
            "key", "visits"
        )
        return ordered.mapInArrow(partial(_verify, likeness), LINKS)

    long_line_weights = lines.filter(col("n_bytes") >= _BYTES_PER_WEIGHT).select(
        "line_id", _line_weight()
    )
    weighted = candidates.join(long_line_weights, "line_id", "left").fillna(1, "weight")
    sliced = materialize(_assign_slices(weighted, likeness.slice_lines), "sliced-lines")
    index_rows = sliced.withColumn("visits", lit(False))
    components = connected_components(find_verified_links(index_rows))
    multi_slice_rows = index_rows.filter("n_slices > 1")
    if multi_slice_rows.isEmpty():
        return components
    probe_rows = materialize(
        _build_probe_rows(multi_slice_rows, components), "visiting-lines"
    )
    cross_slice_links = find_verified_links(multi_slice_rows.unionByName(probe_rows))
    return connected_components(
        cross_slice_links.union(components.filter("node != root"))
    )


def block_masks(max_distance: int, n_lines: int, bucket_size: int) -> list[int]:
    """Return signed 64-bit masks for the fewest tables whose buckets average at most `bucket_size`."""
    if not 0 <= max_distance <= 8:
        raise ValueError("max_distance must be from 0 to 8")
    for n_key_blocks in count(1):
        n_blocks = max_distance + n_key_blocks
        if n_lines / 2 ** (64 * n_key_blocks / n_blocks) <= bucket_size:
            break
    bounds = [64 * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [2**high - 2**low for low, high in pairwise(bounds)]
    masks = [sum(key_blocks) for key_blocks in combinations(blocks, n_key_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_simhash_candidates(lines: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each line once per bucket that holds a close fingerprint or is too large to filter."""
    n_lines = lines.count()
    masks = block_masks(
        likeness.max_distance, n_lines, _USUAL_BUCKET * likeness.slice_lines
    )
    blocks = array([col("simhash").bitwiseAND(mask) for mask in masks])
    by_bucket = lines.select(posexplode(blocks).alias("table", "bits")).groupBy(
        "table", "bits"
    )
    oversized = by_bucket.count().filter(
        col("count") > _LARGEST_SCREENED * likeness.slice_lines
    )
    oversized_lookup = Mailboxes.post(
        oversized.withColumn("part", lit(0)), "crowded-blocks"
    )

    n_keys = n_lines * len(masks)
    assign_shards = partial(
        _place, masks, oversized_lookup, choose_shard_count(lines.sparkSession, n_lines)
    )
    packed = lines.select("simhash", "line_id").mapInArrow(assign_shards, PACKED_SCHEMA)
    filter_candidates = partial(_filter_candidates, likeness.max_distance, masks)
    return repartition_by_shard(packed, n_keys).mapInArrow(filter_candidates, _SUSPECTS)


def _find_minhash_candidates(
    lines: DataFrame, scan_words: WordScan, likeness: SimilarityConfig
) -> DataFrame:
    """Return lines that share a band, with a constant SimHash to bypass the distance filter."""
    banding = Banding.reaching(likeness.min_similarity, likeness.min_recall)
    return assign_band_buckets(lines, scan_words, banding).withColumn(
        "simhash", lit(0).cast("long")
    )


def _normalize_whitespace(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Trim each line and collapse runs of whitespace to a single space."""
    for batch in batches:
        words = [b" ".join(line.split()) for line in to_byte_strings(batch["words"])]
        yield pa.record_batch({"line_id": batch["line_id"], "words": words})


def _line_weight() -> Column:
    return (1 + col("n_bytes") / _BYTES_PER_WEIGHT).cast("int").alias("weight")


def _assign_slices(rows: DataFrame, slice_weight: int) -> DataFrame:
    """Assign each row a `slice`, one of the `n_slices` that its bucket is split into."""
    n_slices = ceil(F.sum("weight") / slice_weight).cast("int").alias("n_slices")
    bucket_sizes = rows.groupBy("bucket").agg(F.count("*").alias("n_lines"), n_slices)
    multi_slice_buckets = materialize(
        bucket_sizes.filter("n_slices > 1"), "crowded-buckets"
    )
    return (
        skew_join_groups(
            rows, multi_slice_buckets, ["bucket"], "n_lines", "line_id", "left"
        )
        .fillna(1, "n_slices")
        .withColumn("slice", pmod(F.hash("line_id", "bucket"), "n_slices"))
        .drop("n_lines")
    )


def _build_probe_rows(crowded: DataFrame, components: DataFrame) -> DataFrame:
    """Replicate each line outside its bucket's largest component to the bucket's other slices."""
    line_roots = components.withColumnRenamed("node", "line_id")
    root = coalesce("root", "line_id")
    with_roots = crowded.join(line_roots, "line_id", "left").withColumn("root", root)
    largest = (
        with_roots.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(max_by("root", "count").alias("largest"), F.sum("count").alias("n_lines"))
    )
    joined = skew_join_groups(
        with_roots, materialize(largest, "largest"), ["bucket"], "n_lines", "line_id"
    )
    other_slices = array_remove(sequence(lit(0), col("n_slices") - 1), col("slice"))
    probe_rows = joined.filter("root != largest").withColumn(
        "slice", explode(other_slices)
    )
    return probe_rows.withColumn("visits", lit(True)).select(crowded.columns)


def _buckets(simhashes: np.ndarray, mask: int) -> np.ndarray:
    return mix64(mix64((simhashes & mask).view(np.uint64)) + mask % 2**64).view(
        np.int64
    )


def _place(
    masks: list[int],
    crowded: Mailboxes,
    n_ranges: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign each line to one shard per table. `shard % len(masks)` identifies the table.

    Lines in oversized (`crowded`) buckets need not be co-located, so they go to negative shard ids
    unique to their batch.
    """
    oversized = crowded.open(0)
    tables, bits = (oversized[name].to_numpy() for name in ("table", "bits"))
    for batch in coalesce_batches(_PLACED_BYTES, iter_with_memory_cleanup(batches)):
        simhashes, line_ids = (column.to_numpy() for column in batch.columns)
        for table, mask in enumerate(masks):
            ranges = _buckets(simhashes, mask) % n_ranges
            ranges[np.isin(simhashes & mask, bits[tables == table])] = -1 - line_ids[0]
            order = np.argsort(ranges)
            shards = ranges[order] * len(masks) + table
            bounds = run_bounds(shards)
            yield pack(shards[bounds[:-1]], bounds, simhashes[order], line_ids[order])


def _filter_candidates(
    max_distance: int, masks: list[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidate lines. A close pair that collides in several tables counts only in the first."""
    for shard, simhashes, line_ids in unpack(batches):
        table = shard % len(masks)
        buckets = _buckets(simhashes, masks[table])
        is_candidate = np.full(len(line_ids), shard < 0)
        earlier_masks = np.array(masks[:table], np.int64)[:, None]
        order = np.argsort(buckets)
        for start, end in pairwise(run_bounds(buckets[order]) if shard >= 0 else ()):
            indices = order[start:end]
            bucket_hashes = simhashes[indices]
            for left, right in find_close_pairs(
                bucket_hashes, max_distance, masks[table]
            ):
                is_new = (
                    (bucket_hashes[left] ^ bucket_hashes[right]) & earlier_masks
                ).all(axis=0)
                is_candidate[indices[left[is_new]]] = is_candidate[
                    indices[right[is_new]]
                ] = True
        if is_candidate.any():
            rows = pa.record_batch(
                {"bucket": buckets, "line_id": line_ids, "simhash": simhashes}
            )
            yield rows.filter(is_candidate)


def find_close_pairs(
    simhashes: np.ndarray, max_distance: int, shared: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs within `max_distance` among fingerprints that match in the `shared` bits.

    A close pair also matches in at least one of `max_distance + 1` blocks of the remaining bits,
    and is yielded once per matching block. If that would prune too few pairs, fall back to
    comparing all pairs, a few rows at a time.
    """
    n = len(simhashes)
    blocks = _remaining_block_masks(shared, max_distance + 1)
    # Pack the block hash in the high bits and the row index in the low bits to group in one sort.
    keyed = mix64(simhashes.view(np.uint64) & blocks) << 32 | np.arange(
        n, dtype=np.uint64
    )
    keyed.sort()
    is_last = np.ones(keyed.shape, bool)
    is_last[:, :-1] = (keyed[:, 1:] ^ keyed[:, :-1]) >> 32 != 0
    ends = np.flatnonzero(is_last) + 1
    next_positions = np.arange(1, keyed.size + 1)
    pair_counts = ends.repeat(np.diff(ends, prepend=0)) - next_positions
    bounds = lengths_to_bounds(pair_counts)
    if bounds[-1] <= min(n * n // 2 // _LISTING_COST, _MOST_LISTED_PAIRS):
        indices = (keyed.ravel() & 0xFFFFFFFF).view(np.int64)
        ordered = simhashes.view(np.uint64)[indices]
        right = np.arange(bounds[-1]) + (next_positions - bounds[:-1]).repeat(
            pair_counts
        )
        distances = np.bitwise_count(ordered.repeat(pair_counts) ^ ordered[right])
        matches = np.flatnonzero(distances <= max_distance)
        yield indices[bounds.searchsorted(matches, "right") - 1], indices[
            right[matches]
        ]
        return
    for start in range(0, n, _ROWS_PER_STEP):
        rest = simhashes[start:]
        matches = np.flatnonzero(
            hamming_distances(rest[:_ROWS_PER_STEP], rest) <= max_distance
        )
        left, right = np.divmod(matches, len(rest))
        yield start + left[left < right], start + right[left < right]


@cache
def _remaining_block_masks(shared: int, n_blocks: int) -> np.ndarray:
    bits = [1 << bit for bit in range(64) if not shared >> bit & 1]
    return np.array(
        [[sum(bits[block::n_blocks])] for block in range(n_blocks)], np.uint64
    )


def _verify(
    likeness: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slice_groups = groupby(
        _group_slices_by_size(
            coalesce_batches(_VERIFIED_BYTES, iter_with_memory_cleanup(batches))
        ),
        itemgetter(0),
    )
    slice_links = (
        (_verify_small_slices if key is None else _verify_slice)(
            likeness, map(itemgetter(1), group)
        )
        for key, group in slice_groups
    )
    return build_spanning_forest(chain.from_iterable(slice_links))


def _group_slices_by_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int | None, pa.RecordBatch]]:
    """Yield `(key, rows)` per slice, combining a batch's small slices under the key None.

    A batch's first and last slices may span other batches, so they are never treated as small.
    """
    for batch in filter(len, batches):
        keys = batch["key"].to_numpy()
        bounds = run_bounds(keys)
        has_probes = batch["visits"].to_numpy(zero_copy_only=False)[bounds[1:] - 1]
        n_lines = np.diff(bounds)
        n_bytes = np.add.reduceat(
            pc.binary_length(batch["words"]).to_numpy(), bounds[:-1]
        )
        n_pairs = n_lines * (n_lines - 1) // 2
        is_small = (n_lines <= _FEW_LINES) | (n_bytes <= n_lines * _SHORT_LINE_BYTES)
        is_small &= (n_pairs <= _MOST_LISTED_PAIRS // 2) & ~has_probes
        is_small[[0, -1]] = False
        chunk_ids = np.cumsum(n_pairs * is_small) // (_MOST_LISTED_PAIRS // 2)
        for i in np.flatnonzero(~is_small):
            yield keys[bounds[i]], batch[bounds[i] : bounds[i + 1]]
            if i == 0:
                for chunk_id in np.unique(chunk_ids[is_small]):
                    yield None, batch.filter(
                        (is_small & (chunk_ids == chunk_id)).repeat(n_lines)
                    )


def _verify_small_slices(
    likeness: SimilarityConfig, rows: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the similar pairs that connect lines in batches of complete slices without probe rows.

    Each line checks one candidate first, then progressively more of those not yet in its component.
    """
    for batch in rows:
        word_lists = pc.split_pattern(batch["words"], " ")
        word_ids = word_lists.flatten().dictionary_encode().indices.to_numpy()
        n_words = word_lists.value_lengths().to_numpy()
        pending = _prefilter_pairs(likeness, batch, word_ids, n_words)
        labels, pairs_per_line = np.arange(len(batch)), 1
        while pending.size:
            is_selected = np.ones(pending.shape[1], bool)
            is_selected[pairs_per_line:] = (
                pending[0, pairs_per_line:] != pending[0, :-pairs_per_line]
            )
            selected = pending[:, is_selected]
            pending = pending[:, ~is_selected]
            is_similar = are_similar_batch(
                word_ids, lengths_to_bounds(n_words), selected, likeness.min_similarity
            )
            yield tuple(batch["line_id"].to_numpy()[selected[:, is_similar]])
            merged_labels = np.arange(len(batch))
            for links in build_spanning_forest([labels[selected[:, is_similar]]]):
                merged_labels[links["node"].to_numpy()] = links["parent"].to_numpy()
            labels = merged_labels[labels]
            pairs_per_line = 8 * pairs_per_line
            pending = pending[:, labels[pending[0]] != labels[pending[1]]]


def _prefilter_pairs(
    likeness: SimilarityConfig,
    slices: pa.RecordBatch,
    words: np.ndarray,
    n_words: np.ndarray,
) -> np.ndarray:
    """Return the indices of close pairs in each slice, excluding pairs that share too few words.

    Each word occurrence sets a bit in its line's bitmap. A bit missing from the other line's bitmap
    implies an edit.
    """
    bounds = run_bounds(slices["key"].to_numpy())
    indices = np.arange(len(slices))
    pair_counts = bounds[1:].repeat(np.diff(bounds)) - indices - 1
    left = indices.repeat(pair_counts)
    right = np.arange(len(left)) + (
        indices + 1 - lengths_to_bounds(pair_counts)[:-1]
    ).repeat(pair_counts)

    bitmaps = np.zeros((len(slices), _VOCABULARY_BITS), bool)
    occurrence_hashes = rehash_by_occurrence(words.astype(np.uint64), n_words)
    bitmaps[indices.repeat(n_words), occurrence_hashes % _VOCABULARY_BITS] = True
    left_overlap = n_words[left]
    right_overlap = n_words[right]
    max_lengths = np.maximum(left_overlap, right_overlap)
    for bits in np.packbits(bitmaps, axis=1).view(np.uint64).T:
        left_bits, right_bits = bits[left], bits[right]
        left_overlap -= np.bitwise_count(left_bits & ~right_bits)
        right_overlap -= np.bitwise_count(right_bits & ~left_bits)
    simhashes = slices["simhash"].to_numpy().view(np.uint64)
    is_candidate = (
        np.bitwise_count(simhashes[left] ^ simhashes[right]) <= likeness.max_distance
    )
    is_candidate &= (
        np.minimum(left_overlap, right_overlap) / max_lengths >= likeness.min_similarity
    )
    return np.stack([left[is_candidate], right[is_candidate]])


def _verify_slice(
    likeness: SimilarityConfig, rows: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the similar pairs that connect a slice's lines. Index rows must precede probe rows."""
    buffered = []
    for batch in rows:
        buffered.append(batch)
        if batch["visits"][-1].as_py():
            break
    head = pa.concat_batches(buffered)
    index = _SliceIndex(head[: head["visits"].false_count], likeness)
    positions = count()
    for batch in chain([head], rows):
        lines = zip(
            batch["line_id"].to_numpy(),
            batch["simhash"].to_numpy(),
            to_byte_strings(batch["words"]),
        )
        pairs = [
            (line_id, match_id)
            for line_id, simhash, words in lines
            for match_id in index.link(next(positions), simhash, words)
        ]
        yield tuple(np.array(pairs, np.int64).reshape(-1, 2).T)


class _SliceIndex:
    """In-memory index of one slice's lines and the connected components found so far."""

    def __init__(self, rows: pa.RecordBatch, likeness: SimilarityConfig):
        self._ids = rows["line_id"].to_numpy()
        self._simhashes = rows["simhash"].to_numpy()
        self._words = to_byte_strings(rows["words"])
        self._likeness = likeness
        self._group = np.arange(len(rows))
        self._lengths = np.array(
            [words.count(b" ") + 1 for words in self._words], np.int64
        )
        self._n_bins = 1 + _BINS_PER_WORD * int(self._lengths.sum()) // max(
            len(rows), 1
        )

    def link(self, place: int, simhash: np.int64, words: bytes) -> Iterator[int]:
        """Yield one matching line id per component that the line at index `place` is not yet in.

        Lines that are already connected are not compared, so a clique costs one check per line.
        """
        labels, tokens = self._group, words.split()
        label = labels[place] if place < len(labels) else place
        distances = hamming_distances(np.array([simhash]), self._simhashes[:place])[0]
        pending = np.flatnonzero(distances <= self._likeness.max_distance)
        is_filtered = False
        while len(pending := pending[labels[pending] != label]):
            candidate, pending = pending[-1], pending[:-1]
            if are_similar(
                tokens, self._words[candidate].split(), self._likeness.min_similarity
            ):
                labels[labels == labels[candidate]] = label
                yield self._ids[candidate]
            elif len(pending) and not is_filtered:
                pending = self._sharing_enough(tokens, pending)
                is_filtered = True

    def _sharing_enough(self, tokens: list[bytes], places: np.ndarray) -> np.ndarray:
        """Drop candidates with too little word overlap. Bin collisions can only overestimate it."""
        overlap = np.minimum(self._histograms[places], self._histogram(tokens)).sum(
            axis=1
        )
        max_lengths = np.maximum(self._lengths[places], len(tokens))
        return places[overlap / max_lengths >= self._likeness.min_similarity]

    @cached_property
    def _histograms(self) -> np.ndarray:
        return np.array([self._histogram(words.split()) for words in self._words])

    def _histogram(self, tokens: list[bytes]) -> np.ndarray:
        bins = np.fromiter(map(hash, tokens), np.int64) % self._n_bins
        return np.bincount(bins, minlength=self._n_bins).astype(np.int32)

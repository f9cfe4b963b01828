"""Exact substring deduplication with suffix arrays: remove every passage that occurs in an earlier document.

A corpus-wide suffix array would not fit in one task, and is not needed: identical windows fall in segments with the
same anchor (see ``pieces``), so the segments of each anchor can be processed independently.

1. Shuffle the hashes of the anchors and of the longer cores around them, without any text, to find those that occur
   more than once. Only these candidate segments can contain duplicates.
2. Materialize the excerpts of text that the candidates cover. In several passes (waves), split the excerpts into
   segments and deduplicate them, keeping the earliest document for each.
3. For each anchor, build a suffix array over the segments that may share a window. Identical windows are adjacent in
   it, and the earliest document owns them.
4. From every document's candidate segments, remove the bytes of the windows that it doesn't own.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    length,
    lit,
    nvl,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from staygauge.llm import batches as arrays
from staygauge.llm.corpus import repartition_by_size, text_or_empty
from staygauge.llm.pieces import (
    CORES_PER_SEGMENT,
    MAX_WINDOWS_PER_PIECE,
    WORD_BYTES,
    Pieces,
    core_fingerprints,
    split_segments,
    may_share_windows,
    concat_segment_bytes,
    hash_segments,
    word_offsets,
    sliding_uint64_view,
)
from staygauge.llm.suffix_array import build_suffix_arrays
from staygauge.operators.lookup import materialize_lookup
from staygauge.operators.partitioning import shuffle_partitions
from staygauge.session import temporary_settings
from staygauge.sources.workspace import materialize, scratch_path, short_lived_scratch

_LAST_RANK = (1 << 63) - 1
_TEXT_BYTES_PER_BUCKET = 8 << 20
# Approximate size of the start-offset and owner tables, as a fraction of the corpus size.
_NARROW_SHARE = 0.1
# Maximum size of one pass's segments, as a fraction of the corpus size, unless they are small anyway.
_WAVE_SHARE = 0.75
_SMALL_WAVE_BYTES = 32 << 20
_ROUTED_BYTES = 1 << 20
_MAX_ENTRIES_PER_ANCHOR = 8
_CUT_BYTES = 256 << 10
_SORTED_BYTES = 256 << 10
_SORTED_ROWS = 200_000

_ANCHOR_TYPES = {
    "check": np.uint32,
    "marks": np.uint64,
    "row_key": np.int64,
    "start": np.int32,
    "frequent": np.bool_,
}
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_OWNED_SCHEMA = "rank bigint, piece_hash bigint, windows bigint"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


@dataclass(frozen=True)
class SubstringOptions:
    """``window_bytes`` is the minimum duplicate length to remove. The other two settings never change the result.

    Segments overlap, so they are several times as large as the text they cover. To limit disk usage they are processed
    in ``waves`` passes, or more if the text is heavily duplicated. An anchor with more than ``max_block_pieces``
    distinct segments is treated as skewed and partitioned by window.
    """

    window_bytes: int = 50
    waves: int = 2
    max_block_pieces: int = 64


def _materialize_and_release(
    rows: DataFrame, label: str, corpus_bytes: int | None = None
) -> DataFrame:
    """Materialize the rows and have Spark clean up their shuffle files immediately.

    Pass ``corpus_bytes`` for narrow tables to derive their number of files from the corpus size.
    """
    rows = (
        rows
        if corpus_bytes is None
        else repartition_by_size(rows, int(_NARROW_SHARE * corpus_bytes))
    )
    with temporary_settings(rows.sparkSession, _RELEASE_SHUFFLES):
        return materialize(rows, label)


def _split_by_rank_ties(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a unique rank and those with a tied one, adding a ``row_key`` per rank and text.

    Arrays are collected by that key, so their size is bounded by one text however many ids are duplicated or null.
    """
    tied_ranks = materialize_lookup(
        texts.groupBy("rank").count().where("count > 1").select("rank")
    )
    untied = texts.join(tied_ranks, "rank", "anti").withColumn("row_key", col("rank"))
    return untied, texts.join(tied_ranks, "rank", "semi").withColumn(
        "row_key", xxhash64("rank", "text")
    )


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the elements whose value occurs more than once."""
    order = np.argsort(values)
    is_duplicate = np.zeros(len(values), bool)
    pairs = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate[order[pairs]] = is_duplicate[order[pairs + 1]] = True
    return is_duplicate


def _bucket_anchors(
    chunk: pa.RecordBatch, window_bytes: int, n_buckets: int
) -> pa.RecordBatch:
    """Pack the chunk's anchors by hash bucket.

    To avoid skew, a frequent anchor sends one entry per chunk to its own bucket; the rest are bucketed by row key.
    """
    content, bounds = arrays.flatten_bytes(chunk["text"])
    segments = split_segments(content, bounds, window_bytes)
    fingerprints = core_fingerprints(content, segments, window_bytes)
    by_anchor = np.argsort(segments.anchor)
    runs = arrays.run_starts(segments.anchor[by_anchor])
    counts = arrays.run_lengths(runs, len(by_anchor))
    is_frequent = np.empty(len(by_anchor), bool)
    is_frequent[by_anchor] = np.repeat(counts > _MAX_ENTRIES_PER_ANCHOR, counts)
    use_row_key = is_frequent.copy()
    use_row_key[np.minimum.reduceat(by_anchor, runs)] = False
    row_keys = chunk["row_key"].to_numpy()[segments.text_no]
    buckets = (np.where(use_row_key, row_keys, segments.anchor) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    entries = {
        "check": segments.anchor // n_buckets,
        "marks": fingerprints.view(np.uint64).ravel(),
        "row_key": row_keys,
        "start": segments.start - bounds[segments.text_no],
        "frequent": is_frequent,
    }
    order = np.argsort(buckets, kind="stable")
    offsets = np.append(arrays.run_starts(buckets[order]), len(order))
    packed = {
        name: arrays.pack(entries[name][order].astype(dtype), offsets)
        for name, dtype in _ANCHOR_TYPES.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[offsets[:-1]]].astype(np.int64), **packed}
    )


def _find_bucket_candidates(bucket: pa.Table) -> pa.Table:
    """Return, per document, the start offsets of this bucket's segments with a frequent anchor or a duplicate core."""
    checksums, fingerprints, keys, starts, is_frequent = (
        arrays.unpack(bucket[name].combine_chunks(), dtype)[0]
        for name, dtype in _ANCHOR_TYPES.items()
    )
    duplicates = np.flatnonzero(_duplicate_mask(checksums))
    checksums = checksums[duplicates].astype(np.int64)
    shared = is_frequent.copy()
    shared[duplicates] = np.isin(checksums, checksums[is_frequent[duplicates]])
    for fingerprint in (
        fingerprints[duplicates].view(np.uint16).reshape(-1, CORES_PER_SEGMENT).T
    ):
        present = np.flatnonzero(fingerprint)
        shared[duplicates[present]] |= _duplicate_mask(
            checksums[present] << 16 | fingerprint[present]
        )
    shared = np.flatnonzero(shared)
    shared = shared[np.argsort(keys[shared])]
    offsets = np.append(arrays.run_starts(keys[shared]), len(shared)).astype(np.int32)
    return pa.table(
        {
            "row_key": keys[shared[offsets[:-1]]],
            "starts": pa.ListArray.from_arrays(offsets, starts[shared]),
        }
    )


def _find_candidate_starts(
    texts: DataFrame, n_bytes: int, window_bytes: int
) -> DataFrame:
    """Return the ``starts`` of candidate segments per ``row_key``. Hash collisions only add false positives."""
    n_buckets = (
        max(
            4 * shuffle_partitions(texts.sparkSession),
            n_bytes // _TEXT_BYTES_PER_BUCKET,
        )
        | 1
    )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _bucket_anchors(chunk, window_bytes, n_buckets)
            for chunk in arrays.text_chunks(batches, _ROUTED_BYTES)
        )

    schema = ", ".join(
        ["bucket bigint", *(f"`{name}` binary" for name in _ANCHOR_TYPES)]
    )
    bucketed = texts.select("row_key", "text").mapInArrow(assign_buckets, schema)
    candidates = bucketed.groupBy("bucket").applyInArrow(
        _find_bucket_candidates, "row_key bigint, starts array<int>"
    )
    starts = sort_array(flatten(collect_list("starts")))
    by_row = (
        candidates.repartition("row_key").groupBy("row_key").agg(starts.alias("starts"))
    )
    return _materialize_and_release(by_row, "shared-starts", n_bytes)


def _candidate_segments(
    chunk: pa.RecordBatch, window_bytes: int
) -> tuple[np.ndarray, np.ndarray, Pieces]:
    """Return the chunk's bytes, its text boundaries, and the segments that begin at its ``starts``."""
    content, bounds = arrays.flatten_bytes(chunk["text"])
    text_indices = chunk["starts"].value_parent_indices().to_numpy()
    start_mask = np.zeros(len(content), bool)
    start_mask[bounds[text_indices] + chunk["starts"].flatten().to_numpy()] = True
    return content, bounds, split_segments(content, bounds, window_bytes, start_mask)


def _extract_excerpts(candidate_texts: DataFrame, window_bytes: int) -> DataFrame:
    """Return the ``text`` of every run of consecutive candidate segments, with the lowest ``rank`` containing it.

    A window's anchor depends only on its own bytes, so splitting an excerpt again yields exactly the same segments.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.text_chunks(batches, _CUT_BYTES):
            content, _, segments = _candidate_segments(chunk, window_bytes)
            ends = segments.start + segments.length
            is_run_start = np.ones(len(segments.start), bool)
            is_run_start[1:] = segments.start[1:] != ends[:-1] - window_bytes + 1
            starts = segments.start[is_run_start]
            lengths = ends[np.roll(is_run_start, -1)] - starts
            texts = arrays.pack(
                content[arrays.concat_ranges(starts, lengths)],
                arrays.lengths_to_offsets(lengths),
            )
            yield pa.record_batch(
                {
                    "text": texts,
                    "rank": chunk["rank"].take(segments.text_no[is_run_start]),
                }
            )

    excerpts = candidate_texts.select("rank", "text", "starts").mapInArrow(
        extract, "text binary, rank bigint"
    )
    return _materialize_and_release(
        excerpts.groupBy("text").agg(F.min("rank").alias("rank")), "excerpts"
    )


def _count_passes(starts: DataFrame, n_bytes: int, options: SubstringOptions) -> int:
    n_segments = starts.agg(F.sum(size("starts"))).first()[0] or 0
    segment_bytes = options.window_bytes + MAX_WINDOWS_PER_PIECE // 2
    return max(
        options.waves,
        math.ceil(
            n_segments * segment_bytes / max(_WAVE_SHARE * n_bytes, _SMALL_WAVE_BYTES)
        ),
    )


def _distinct_pieces(
    excerpts: DataFrame, window_bytes: int, wave: int, n_waves: int
) -> DataFrame:
    """Return one pass's deduplicated segments: ``anchor``, ``piece``, and the lowest ``rank`` containing each."""

    def split_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.text_chunks(batches, _CUT_BYTES):
            content, bounds = arrays.flatten_bytes(chunk["text"])
            segments = split_segments(content, bounds, window_bytes)
            segments = segments.where(segments.anchor % n_waves == wave)
            texts = arrays.pack(
                concat_segment_bytes(content, segments),
                arrays.lengths_to_offsets(segments.length),
            )
            yield pa.record_batch(
                {
                    "anchor": segments.anchor,
                    "piece": texts,
                    "rank": chunk["rank"].take(segments.text_no),
                }
            )

    segments = excerpts.mapInArrow(
        split_excerpts, "anchor bigint, piece binary, rank bigint"
    )
    return _materialize_and_release(
        segments.groupBy("anchor", "piece").agg(F.min("rank").alias("rank")), "pieces"
    )


def _owned_window_masks(segments: pa.RecordBatch, window_bytes: int) -> np.ndarray:
    """Return a bitmask per segment of the windows found in no earlier document. Input must be grouped by anchor."""
    content, bounds = arrays.flatten_bytes(segments["piece"])
    block_bounds = np.append(
        bounds[arrays.run_starts(segments["anchor"].to_numpy())], len(content)
    )
    suffixes = build_suffix_arrays(content, block_bounds)
    segment_indices = arrays.owners(bounds)[suffixes]
    is_full_window = suffixes + window_bytes <= bounds[segment_indices + 1]
    windows = suffixes[is_full_window]
    segment_indices = segment_indices[is_full_window]

    words = sliding_uint64_view(content)
    is_run_start = np.zeros(len(windows), bool)
    for offset in word_offsets(window_bytes):
        is_run_start[arrays.run_starts(words[windows + offset])] = True
    runs = np.flatnonzero(is_run_start)
    ranks = segments["rank"].to_numpy()[segment_indices]
    is_owned = ranks == np.repeat(
        np.minimum.reduceat(ranks, runs), arrays.run_lengths(runs, len(ranks))
    )

    masks = np.zeros(len(segments), np.int64)
    np.add.at(
        masks,
        segment_indices[is_owned],
        1 << (windows - bounds[segment_indices])[is_owned],
    )
    return masks


def _with_segment_hashes(segments: pa.RecordBatch, window_bytes: int) -> pa.RecordBatch:
    content, bounds = arrays.flatten_bytes(segments["piece"])
    hashes = hash_segments(content, bounds[:-1], np.diff(bounds), window_bytes)
    return segments.append_column("piece_hash", pa.array(hashes))


def _find_conflicting_segments(
    segments: pa.RecordBatch, window_bytes: int
) -> np.ndarray:
    """Return the indices of the segments that may share a window with another segment of the same anchor."""
    rows = np.flatnonzero(_duplicate_mask(segments["anchor"].to_numpy()))
    return (
        rows[
            may_share_windows(
                *arrays.flatten_bytes(segments["piece"].take(rows)), window_bytes
            )
        ]
        if len(rows)
        else rows
    )


def _owners_by_suffix_array(segments: DataFrame, window_bytes: int) -> DataFrame:
    def find_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_key(batches, "anchor", _SORTED_ROWS):
            lengths = np.diff(arrays.flatten_bytes(batch["piece"])[1])
            # A segment without conflicts owns all its windows.
            masks = (1 << (lengths - window_bytes + 1)) - 1
            conflicts = _find_conflicting_segments(batch, window_bytes)
            starts = arrays.run_starts(batch["anchor"].to_numpy()[conflicts])
            counts = arrays.run_lengths(starts, len(conflicts))
            sizes = np.add.reduceat(lengths[conflicts], starts)
            # Batch blocks of similar size, since they finish in a similar number of steps.
            blocks = np.argsort(sizes)
            for block_slice in arrays.weighted_slices(sizes[blocks], _SORTED_BYTES):
                rows = conflicts[
                    arrays.concat_ranges(
                        starts[blocks[block_slice]], counts[blocks[block_slice]]
                    )
                ]
                masks[rows] = _owned_window_masks(batch.take(rows), window_bytes)
            owners = _with_segment_hashes(batch, window_bytes).select(
                ["rank", "piece_hash"]
            )
            yield owners.append_column("windows", pa.array(masks)).filter(masks != 0)

    return (
        segments.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(find_owners, _OWNED_SCHEMA)
    )


def _owners_by_window(segments: DataFrame, window_bytes: int) -> DataFrame:
    """Find window owners for skewed anchors too large for one task, by exploding their segments into windows."""

    def add_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _with_segment_hashes(batch, window_bytes) for batch in filter(len, batches)
        )

    segments = segments.select("rank", "piece").mapInArrow(
        add_hashes, "rank bigint, piece binary, piece_hash bigint"
    )
    offsets = explode(sequence(lit(0), length("piece") - window_bytes))
    windows = segments.withColumn("offset", offsets).select(
        "rank",
        "piece_hash",
        "offset",
        substring("piece", col("offset") + 1, window_bytes).alias("window"),
    )
    min_ranks = windows.groupBy("window").agg(F.min("rank").alias("rank"))
    # A hash is enough to distinguish windows within a document, so join on it and shuffle their bytes only once.
    hashed, owners = (
        df.withColumn("window", xxhash64("window")) for df in (windows, min_ranks)
    )
    owned = hashed.join(owners, ["rank", "window"], "semi")
    return owned.groupBy("rank", "piece_hash").agg(
        bit_or(expr("shiftleft(1L, offset)")).alias("windows")
    )


def _segment_occurrences(candidate_texts: DataFrame, window_bytes: int) -> DataFrame:
    """Map tied rows to the candidate segments they contain: distinct ``rank``, ``row_key`` and ``piece_hash``."""

    def hash_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.text_chunks(batches, _CUT_BYTES):
            content, _, segments = _candidate_segments(chunk, window_bytes)
            hashes = hash_segments(
                content, segments.start, segments.length, window_bytes
            )
            yield chunk.select(["rank", "row_key"]).take(
                segments.text_no
            ).append_column("piece_hash", pa.array(hashes))

    return _materialize_and_release(
        candidate_texts.mapInArrow(
            hash_candidates, "rank bigint, row_key bigint, piece_hash bigint"
        ).distinct(),
        "holders",
    )


def _find_owners_in_pass(
    segments: DataFrame, n_bytes: int, options: SubstringOptions
) -> DataFrame:
    skewed = (
        segments.groupBy("anchor")
        .count()
        .where(col("count") > options.max_block_pieces)
        .select("anchor")
    )
    skewed = materialize_lookup(_materialize_and_release(skewed, "crowded", n_bytes))
    regular_owners = _owners_by_suffix_array(
        segments.join(skewed, "anchor", "anti"), options.window_bytes
    )
    skewed_owners = _owners_by_window(
        segments.join(skewed, "anchor", "semi"), options.window_bytes
    )
    return regular_owners.unionByName(
        _materialize_and_release(skewed_owners, "owners", n_bytes)
    )


def _find_window_owners(
    texts: DataFrame, starts: DataFrame, n_bytes: int, options: SubstringOptions
) -> DataFrame:
    """Return ``rank``, ``piece_hash`` and a bitmask of owned ``windows``. Each pass deletes its intermediate data."""
    spark = texts.sparkSession
    paths = [
        scratch_path(spark, "owners")
        for _ in range(_count_passes(starts, n_bytes, options))
    ]
    bytes_per_pass = n_bytes // len(paths)
    with short_lived_scratch(spark):
        excerpts = _extract_excerpts(
            texts.join(starts, "row_key"), options.window_bytes
        )
        for pass_index, path in enumerate(paths):
            with short_lived_scratch(spark):
                segments = _distinct_pieces(
                    excerpts, options.window_bytes, pass_index, len(paths)
                )
                owners = _find_owners_in_pass(segments, bytes_per_pass, options)
                with temporary_settings(spark, _RELEASE_SHUFFLES):
                    repartition_by_size(
                        owners, int(_NARROW_SHARE * bytes_per_pass)
                    ).write.parquet(path)
    return spark.read.schema(_OWNED_SCHEMA).parquet(*paths)


def _owned_windows_by_row(
    owners: DataFrame, tied_segments: DataFrame, n_bytes: int
) -> DataFrame:
    """Collect, per ``row_key``, the segments in which it owns windows, each with a bitmask of those windows."""
    keyed = owners.join(tied_segments, ["rank", "piece_hash"], "left").withColumn(
        "row_key", nvl("row_key", "rank")
    )
    owned = collect_list(struct("piece_hash", "windows")).alias("owned")
    return _materialize_and_release(
        keyed.repartition("row_key").groupBy("row_key").agg(owned), "ownership", n_bytes
    )


def _duplicate_spans(
    chunk: pa.RecordBatch, content: np.ndarray, segments: Pieces, window_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the span to remove from each segment.

    A segment's windows overlap, so the span runs from its first to its last unowned window.
    """
    owned = chunk["owned"].flatten()
    owned_keys = (
        owned.field("piece_hash").to_numpy()
        + chunk["owned"].value_parent_indices().to_numpy()
    )
    keys = (
        hash_segments(content, segments.start, segments.length, window_bytes)
        + segments.text_no
    )
    indices = pc.index_in(keys, pa.array(owned_keys)).fill_null(-1).to_numpy()
    unowned = (
        (1 << (segments.length - window_bytes + 1))
        - 1
        - np.append(owned.field("windows").to_numpy(), 0)[indices]
    )
    starts, unowned = segments.start[unowned > 0], unowned[unowned > 0]
    first, last = (np.frexp(bits)[1] - 1 for bits in (unowned & -unowned, unowned))
    return starts + first, starts + last + window_bytes


def _remove_duplicate_spans(chunk: pa.RecordBatch, window_bytes: int) -> pa.RecordBatch:
    content, bounds, segments = _candidate_segments(chunk, window_bytes)
    starts, ends = _duplicate_spans(chunk, content, segments, window_bytes)
    text_indices = np.searchsorted(bounds, starts, side="right") - 1
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (starts[1:] > ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    starts = starts[is_run_start]
    ends = ends[np.roll(is_run_start, -1)]
    text_indices = text_indices[is_run_start]

    span_offsets = np.searchsorted(starts, bounds)
    spans = pa.StructArray.from_arrays(
        [starts - bounds[text_indices], ends - bounds[text_indices]], ["start", "end"]
    )
    interval_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(content)
    )
    retained_bytes = content[
        np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
    ]
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_bytes": np.diff(bounds),
            "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": arrays.pack(
                retained_bytes,
                bounds - arrays.lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )


def remove_repeated_substrings(
    docs: DataFrame, options: SubstringOptions = SubstringOptions()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal ``removed`` spans (end exclusive) and ``kept`` bytes.

    A UTF-8 byte is removed if it lies in a window that also occurs in a document with a smaller id. Windows never cross
    documents and are matched against the original input. A span may split a character, so ``kept`` is binary.

    Null text is treated as empty, texts shorter than a window are unchanged, and long ones are not truncated.
    Duplicates within a document are retained, as are those between rows with the same id, including duplicate rows.
    A null id counts as the largest possible one. Empty input gives an empty result, and other columns are ignored.
    """
    if options.window_bytes < WORD_BYTES:
        raise ValueError(f"A window needs at least {WORD_BYTES} bytes")
    doc_id = col("doc_id").cast("bigint")
    rank = coalesce(doc_id, lit(_LAST_RANK))
    texts = docs.select(
        doc_id.alias("doc_id"),
        rank.alias("rank"),
        text_or_empty().cast("binary").alias("text"),
    )
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    untied, tied = _split_by_rank_ties(texts)
    distinct = untied.unionByName(tied.distinct())
    starts = _find_candidate_starts(distinct, n_bytes, options.window_bytes)
    tied_segments = _segment_occurrences(
        tied.distinct().join(starts, "row_key"), options.window_bytes
    )
    ownership = _owned_windows_by_row(
        _find_window_owners(distinct, starts, n_bytes, options), tied_segments, n_bytes
    )

    def remove_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _remove_duplicate_spans(chunk, options.window_bytes)
            for chunk in arrays.text_chunks(batches, _CUT_BYTES)
        )

    annotated = (
        untied.unionByName(tied)
        .join(starts, "row_key", "left")
        .join(ownership, "row_key", "left")
    )
    return annotated.mapInArrow(remove_duplicates, _RESULT_SCHEMA)

import hashlib
import math
import random
import re
from collections import Counter
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staygauge.llm import queries, substring_dedup
from staygauge.llm.batches import lengths_to_offsets
from staygauge.llm.pieces import split_segments, may_share_windows, concat_segment_bytes
from staygauge.llm.substring_dedup import SubstringOptions, remove_repeated_substrings
from staygauge.llm.suffix_array import build_suffix_arrays
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_corpus,
    write_data_folder,
    make_text,
    read_document_rows,
)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.binary(max_size=30) | st.text("ab", max_size=80).map(str.encode), max_size=6
    )
)
def test_suffix_arrays_match_sorted_suffixes(blocks):
    offsets = lengths_to_offsets([len(block) for block in blocks])
    expected = [
        start + position
        for start, block in zip(offsets, blocks)
        for position in sorted(range(len(block)), key=lambda position: block[position:])
    ]
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(blocks), np.uint8), offsets).tolist()
        == expected
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.integers(0, 10**6), st.sampled_from([8, 9, 13, 34, 50, 90]))
def test_shared_window_prefilter_has_no_false_negatives(seed, window_bytes):
    rng = random.Random(seed)
    passage = make_text(seed, 40).encode()
    excerpts = (
        passage[start : start + window_bytes + rng.randrange(3)]
        for start in rng.choices(range(12), k=8)
    )
    texts = [
        rng.randbytes(rng.randrange(30)) + excerpt + rng.randbytes(rng.randrange(30))
        for excerpt in excerpts
    ]
    content = np.frombuffer(b"".join(texts), np.uint8)
    segments = split_segments(
        content, lengths_to_offsets([len(text) for text in texts]), window_bytes
    )
    segment_bytes = concat_segment_bytes(content, segments)
    offsets = lengths_to_offsets(segments.length)
    window_sets = [
        {
            segment_bytes[i : i + window_bytes].tobytes()
            for i in range(start, end - window_bytes + 1)
        }
        for start, end in pairwise(offsets)
    ]
    segments_per_window = Counter(
        window for windows in window_sets for window in windows
    )
    has_shared_window = np.array(
        [
            any(segments_per_window[window] > 1 for window in windows)
            for windows in window_sets
        ]
    )
    assert may_share_windows(segment_bytes, offsets, window_bytes)[
        has_shared_window
    ].all()


def test_segmentation_is_independent_of_text_offset_in_chunk():
    text = make_text(1, 30_000).encode()

    def split_with_prefix(prefix: bytes) -> list[tuple]:
        segments = split_segments(
            np.frombuffer(prefix + text, np.uint8),
            lengths_to_offsets([len(prefix), len(text)]),
            50,
        )
        text_segments = segments.where(segments.text_no == 1)
        return list(
            zip(
                text_segments.start - len(prefix),
                text_segments.length,
                text_segments.anchor,
            )
        )

    assert split_with_prefix(b"") == split_with_prefix(make_text(2, 1000).encode())
    assert sum(length - 49 for _, length, _ in split_with_prefix(b"")) == len(text) - 49


def reference_substring_dedup(rows, window_bytes: int):
    texts = [
        (math.inf if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, doc_id, text in sorted(texts, key=lambda entry: entry[0]):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window_bytes + 1):
            if (
                min_rank_by_window.setdefault(text[start : start + window_bytes], rank)
                < rank
            ):
                removal_mask[start : start + window_bytes] = b"x" * window_bytes
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def removed(spark, rows, options: SubstringOptions) -> Counter:
    result = remove_repeated_substrings(make_corpus(spark, rows), options).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    )


def test_query_matches_reference_implementation(spark, data_dir, tmp_path):
    passage = make_text(5, 40)[:50]
    edge_case_texts = [
        passage,
        passage[:49],
        passage * 2,
        passage[:25],
        passage[25:],
        "é" * 24,
        "é" * 400,
        "xé" + "é" * 30,
    ]
    rows = [
        *read_document_rows(spark, data_dir),
        *EDGE_CASE_ROWS,
        *enumerate(edge_case_texts, 10**6),
        (None, passage),
        (908, passage),
    ]
    expected = Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in reference_substring_dedup(
            rows, 50
        )
    )
    result_df = queries.repeated_substrings(
        spark, write_data_folder(spark, tmp_path, rows)
    )
    assert Counter(map(tuple, result_df.collect())) == expected


@pytest.mark.parametrize(
    "options",
    [SubstringOptions(50, 1, 1), SubstringOptions(13, 3, 8), SubstringOptions(8, 1)],
)
def test_finds_all_duplicates_with_skewed_anchors_and_short_windows(spark, options):
    rng = random.Random(options.window_bytes)
    phrases = ["ab", "ba", "a" * 30, make_text(1, 5), make_text(2, 7), "ß"]
    rows = [
        (
            rng.choice([None, *range(90)]),
            "".join(rng.choices(phrases, k=rng.randrange(25))),
        )
        for _ in range(150)
    ]
    assert removed(spark, rows, options) == Counter(
        reference_substring_dedup(rows, options.window_bytes)
    )


def test_preserves_texts_shorter_than_window(spark):
    rows = [(1, "same"), (2, "same"), (3, None)]
    assert removed(spark, rows, SubstringOptions()) == Counter(
        reference_substring_dedup(rows, 50)
    )


def test_handles_thousands_of_duplicate_and_null_ids(spark):
    first_text = make_text(1, 60)
    second_text = make_text(2, 60)
    rows = [
        (1, first_text),
        *[(2, second_text + first_text)] * 4000,
        *((None, f"{second_text} {make_text(3, 30)} {i}") for i in range(4000)),
    ]
    assert removed(spark, rows, SubstringOptions()) == Counter(
        reference_substring_dedup(rows, 50)
    )


def test_skips_storing_short_common_phrases_and_deletes_segment_files_between_passes(
    spark, monkeypatch
):
    # Synthetic data: phrases too short to be removed, padded with random hex digits, plus one exact duplicate.
    rng = random.Random(1)
    phrases = [rng.randbytes(18).hex() for _ in range(300)]
    rows = [
        (doc_id, rng.randbytes(20).hex() + phrase + rng.randbytes(20).hex())
        for doc_id, phrase in enumerate(phrases * 3)
    ]
    rows.append((900, rows[0][1]))
    counts = []
    files = []
    original_distinct_pieces = substring_dedup._distinct_pieces

    def spy_distinct_pieces(*args):
        assert not any(file.exists() for file in files)
        segments_df = original_distinct_pieces(*args)
        counts.append(segments_df.count())
        files.extend(Path(urlparse(uri).path) for uri in segments_df.inputFiles())
        return segments_df

    monkeypatch.setattr(substring_dedup, "_distinct_pieces", spy_distinct_pieces)
    assert removed(spark, rows, SubstringOptions()) == Counter(
        reference_substring_dedup(rows, 50)
    )
    assert files and 0 < sum(counts) < 30

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from staygauge.llm import queries
from staygauge.llm.context_mixing import (
    ContextMixingModel,
    MixerOptions,
    _extract_grams,
    code_lengths,
)
from staygauge.llm.unigram import UnigramModel
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_corpus,
    write_data_folder,
    make_text,
    read_document_rows,
)


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), None]


def reference_scores(texts, training_texts) -> list[tuple]:
    counts = Counter(token for text in training_texts for token in tokens(text))
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            len(doc),
            sum(token in counts for token in doc),
            sum(math.log10((counts[t] + 0.1) / denominator) for t in doc),
        )
        for doc in map(tokens, texts)
    ]


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0


def test_query_matches_unigram_reference_and_beats_zlib_on_held_out_text(
    spark, data_dir, tmp_path
):
    rows = [*read_document_rows(spark, data_dir), *EDGE_CASE_ROWS]
    training = [text for doc_id, text in rows if not is_held_out(doc_id)]
    result = queries.language_model_scores(
        spark, write_data_folder(spark, tmp_path, rows)
    ).collect()
    reference = reference_scores([text for _, text in rows], training)
    expected = sorted(
        (doc_id or 0, is_held_out(doc_id), *scores)
        for (doc_id, _), scores in zip(rows, reference)
    )
    actual = sorted(
        (row.doc_id or 0, row.held_out, row.n_tokens, row.n_known, row.base_score)
        for row in result
    )
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-9)
    assert {row.train_tokens for row in result} == {
        sum(len(tokens(text)) for text in training)
    }

    assert all(-math.inf < row.score < 0 for row in result)
    held_out = "".join(
        text or "" for doc_id, text in rows if is_held_out(doc_id)
    ).encode()
    assert sum(row.score for row in result if row.held_out) / -math.log10(2) < 8 * len(
        zlib.compress(held_out, 9)
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 5000])
def test_unigram_scores_are_independent_of_broadcast_size(spark, broadcast_bytes):
    training = [make_text(seed, 200) for seed in range(10)]
    model = UnigramModel.fit(
        make_corpus(spark, enumerate(training)), broadcast_bytes=broadcast_bytes
    )
    actual = sorted(
        tuple(row)[1:]
        for row in model.score(make_corpus(spark, EDGE_CASE_ROWS)).collect()
    )
    assert model.frequent_from > 1
    assert np.array(actual) == pytest.approx(
        np.array(
            sorted(reference_scores([text for _, text in EDGE_CASE_ROWS], training))
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = make_corpus(spark, [(seed, make_text(seed, 300)) for seed in range(60)])
    return ContextMixingModel.fit(docs, MixerOptions(table_bits=18))


def bits(model, texts: list[bytes], **overrides) -> np.ndarray:
    return code_lengths(
        pa.array(texts),
        model.counts.value,
        model.mixer,
        replace(model.options, **overrides),
    )


def test_next_byte_probabilities_sum_to_one(model):
    for context in (b" the", b"qqqq", b"\xff" * 4):
        grams = np.array(
            [
                int.from_bytes(context + bytes([symbol]), "little")
                for symbol in range(256)
            ]
        )
        log_odds = model.mixer.shares(model.counts.value, grams)[:-1].sum(axis=2)
        assert (1 / (1 + np.exp(-log_odds))).prod(axis=1).sum() == pytest.approx(
            1, abs=1e-4
        )


def test_vectorized_scoring_matches_bit_by_bit_reference(model):
    texts = [b"", b"a", make_text(100, 70).encode(), "ü".encode() * 200, b"x" * 127]
    expected = []
    for text in texts:
        logits = model.mixer.shares(
            model.counts.value, _extract_grams(pa.array([text]), True)[0]
        )[:-1]
        total = 0.0
        gains = np.ones(5)
        gradient = np.zeros(5)
        block_bits = 8 * model.options.block_bytes
        for n_bits, inputs in enumerate(logits.reshape(-1, 5), 1):
            probability = 1 / (1 + math.exp(-np.clip(inputs @ gains, -16, 16)))
            total = total - math.log2(probability)
            gradient = gradient + (1 - probability) * inputs / block_bits
            if n_bits % block_bits == 0:
                gains = gains + model.options.adaptation_rate * gradient.clip(-1, 1)
                gradient = np.zeros(5)
        expected.append(total)
    assert bits(model, texts) == pytest.approx(expected, rel=1e-4)


def test_mixing_refinement_and_adaptation_each_reduce_code_length_on_unseen_text(model):
    in_domain = make_text(101, 600).encode()
    # Deliberately corrupted: the same bytes in random order.
    shuffled = bytes(random.Random(0).sample(in_domain, len(in_domain)))
    assert bits(model, [in_domain]) < 0.5 * bits(model, [shuffled])
    unrefined = model.mixer._replace(corrections=np.zeros_like(model.mixer.corrections))
    uniform = unrefined._replace(weights=np.full_like(unrefined.weights, 0.2))
    costs = [
        bits(replace(model, mixer=mixer), [in_domain])
        for mixer in (model.mixer, unrefined, uniform)
    ]
    assert costs[0] < costs[1] < costs[2]
    assert bits(model, [shuffled]) < bits(model, [shuffled], adaptation_rate=0)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored = ContextMixingModel.fit(
        make_corpus(spark, []), MixerOptions(table_bits=10)
    ).score(make_corpus(spark, EDGE_CASE_ROWS))
    assert [row.bits_per_byte for row in scored.collect()] == pytest.approx(
        [8] * len(EDGE_CASE_ROWS), abs=1e-3
    )


@pytest.mark.parametrize("table_bits", [0, 10])
def test_context_scores_are_independent_of_broadcast_size(spark, model, table_bits):
    docs = make_corpus(spark, [(seed, make_text(seed, 300)) for seed in range(60)])
    join_model = ContextMixingModel.fit(docs, MixerOptions(table_bits=table_bits))
    scored = (
        lm.score(make_corpus(spark, EDGE_CASE_ROWS)).orderBy("doc_key").collect()
        for lm in (join_model, model)
    )
    actual, expected = ([row.bits for row in rows] for rows in scored)
    assert actual == pytest.approx(expected, rel=1e-6)
    assert model.rare is None and join_model.rare is not None
    assert 2 * len(join_model.counts.value.keys) <= 1 << table_bits


def test_bit_counts_are_exact_for_seen_and_unseen_contexts(model):
    def get_bit_events(grams: np.ndarray) -> list[tuple]:
        windows = [int(gram).to_bytes(5, "little") for gram in grams]
        return [
            (win[4 - order : 4], n, win[4] >> 7 - n)
            for order in range(5)
            for win in windows
            for n in range(8)
        ]

    counts = Counter(
        get_bit_events(
            _extract_grams(
                pa.array([make_text(seed, 300).encode() for seed in range(60)]), True
            )[0]
        )
    )
    grams = _extract_grams(
        pa.array([make_text(100, 50).encode(), random.Random(0).randbytes(300)]), True
    )[0]
    expected = [
        [
            counts[context, n, prefix ^ flip]
            for context, n, prefix in get_bit_events(grams)
        ]
        for flip in (0, 1)
    ]
    assert model.counts.value.bit_counts(grams).reshape(2, -1).tolist() == expected

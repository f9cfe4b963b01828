import random
import re
from collections import Counter

import numpy as np
import pytest

from staygauge.llm import latent_space, queries
from staygauge.llm.decontamination import (
    DecontaminationOptions,
    Query,
    drop_contaminated,
    find_contamination,
)
from staygauge.llm.latent_space import TERM_TYPE, Passages
from staygauge.sources.tables import create_small_table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_text,
    read_document_rows,
    count_values,
)

BENCHMARK_ITEMS = [
    (item_id, make_text(5000 + item_id, 14 + item_id % 45)) for item_id in range(300)
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_small_table(spark, items, "item_id bigint, text string")


def get_contaminated_docs(result) -> dict:
    return {row.doc_id: row.item_ids for row in result.collect() if row.contaminated}


def test_query_finds_all_brute_force_matches(spark, data_dir):
    def normalize(text: str) -> str:
        return " " + " ".join(re.findall(r"\w+", text.lower())) + " "

    items = [
        normalize(row.text)
        for row in spark.read.parquet(f"{data_dir}/benchmark.parquet").collect()
    ]
    texts = {
        doc_id: normalize(text) for doc_id, text in read_document_rows(spark, data_dir)
    }
    expected = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    detected = set(
        get_contaminated_docs(queries.benchmark_contamination(spark, data_dir))
    )
    assert expected and expected <= detected and len(detected) <= 1.1 * len(expected)


@pytest.mark.parametrize("block_bytes", [1 << 20, 25_000])
def test_detects_quotations_and_paraphrases_at_any_offset(spark, block_bytes):
    rng = random.Random(0)

    def pad_with_random_text(words: list[str]) -> str:
        return " ".join(
            [
                make_text(rng.random(), rng.randrange(150)),
                *words,
                make_text(rng.random(), rng.randrange(90)),
            ]
        )

    def paraphrase(text: str) -> list[str]:
        return [
            f"other{i}" if i % 4 == 1 else word for i, word in enumerate(text.split())
        ]

    quoted = [
        (item_id, pad_with_random_text([f"“{text.upper().replace(' ', ', ')}”"]))
        for item_id, text in BENCHMARK_ITEMS
    ]
    paraphrased = [
        (1000 + item_id, pad_with_random_text(paraphrase(text)))
        for item_id, text in BENCHMARK_ITEMS
    ]
    reversed_rows = [
        (2000 + item_id, pad_with_random_text(text.split()[::-1]))
        for item_id, text in BENCHMARK_ITEMS
    ]
    docs = make_corpus(spark, [*quoted, *paraphrased, *reversed_rows, *EDGE_CASE_ROWS])
    detected = get_contaminated_docs(
        find_contamination(
            docs, benchmark(spark), DecontaminationOptions(block_bytes=block_bytes)
        )
    )
    assert all(
        doc_id < 2000 and item_ids == [doc_id % 1000]
        for doc_id, item_ids in detected.items()
    )
    assert all(doc_id in detected for doc_id, _ in quoted)
    assert sum(doc_id in detected for doc_id, _ in paraphrased) >= 0.95 * len(
        paraphrased
    )


def test_weak_match_is_flagged_only_when_answer_is_present(spark):
    question = "which river runs through the old town and past the mill before it reaches the northern lake"
    weak_match = "what stream runs through the old town and by the mill until it reaches the big lake"
    items = create_small_table(
        spark, [(1, question, "Vellamo")], "item_id bigint, text string, answer string"
    )
    docs = make_corpus(
        spark,
        [
            (1, f"{weak_match}? The Vellamo."),
            (2, f"{weak_match}? Nobody knows."),
            (3, question),
        ],
    )
    assert get_contaminated_docs(find_contamination(docs, items)) == {1: [1], 3: [1]}


def test_handles_edge_case_documents_and_items(spark):
    long_item = make_text(77, 1000)
    item = BENCHMARK_ITEMS[20][1]
    items = benchmark(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "word"),
            (4, item),
            (4, item),
            (5, item),
            (None, long_item),
        ],
    )
    rows = [
        (1, item),
        (1, item),
        (None, item),
        (2, f"{make_text(1, 20_000)} {item}"),
        (3, long_item[2000:3000]),
    ]
    docs = make_corpus(spark, [*EDGE_CASE_ROWS, *rows])
    result = find_contamination(docs, items)
    assert get_contaminated_docs(result) == {1: [4, 5], None: [4, 5], 2: [4, 5], 3: []}
    assert count_values(result, "contaminated") == {
        (True,): len(rows),
        (False,): len(EDGE_CASE_ROWS),
    }
    assert Counter(drop_contaminated(docs, items).collect()) == Counter(
        make_corpus(spark, EDGE_CASE_ROWS).collect()
    )
    assert drop_contaminated(docs, benchmark(spark, [])).count() == docs.count()


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = random.Random(1)
    for _ in range(100):
        query_terms, doc_terms = (
            rng.choices(range(1, 6), k=rng.randrange(1, 90)) for _ in range(2)
        )
        lengths = [0] * (len(doc_terms) + 1)
        for query_term in query_terms:
            prev_row = lengths.copy()
            for i, doc_term in enumerate(doc_terms):
                lengths[i + 1] = (
                    prev_row[i] + 1
                    if query_term == doc_term
                    else max(prev_row[i + 1], lengths[i])
                )
        assert Query.of(0, query_terms, []).common_subsequence(doc_terms) == lengths[-1]


def test_randomised_basis_approximates_exact_svd(spark):
    rng = np.random.default_rng(0)
    texts = (rng.integers(0, 5, (400, 1)) * 12 + rng.integers(1, 13, (400, 16))).astype(
        TERM_TYPE
    )
    df = create_small_table(
        spark, [[terms.tobytes()] for terms in texts], "terms binary"
    ).repartition(3)
    idf = latent_space.inverse_frequencies(latent_space.passage_frequencies(df, 61, 16))
    tfidf = Passages.cut(texts.ravel(), np.arange(401) * 16, 16, 16).weighted(idf)
    basis = latent_space.latent_basis(df, 400, tfidf, idf, 5, 0)
    dense = tfidf.times(np.eye(61, dtype=np.float32))
    assert basis.T @ basis == pytest.approx(np.eye(5), abs=1e-4)
    assert np.sum((dense @ basis) ** 2) > 0.95 * np.sum(
        np.linalg.svdvals(dense)[:5] ** 2
    )


def test_detects_exact_ngram_match_regardless_of_item_coverage(spark):
    items = [(1, make_text(1, 59)), (2, make_text(2, 200))]

    def make_excerpts(length: int) -> list[tuple[int, str]]:
        return [
            (
                item_id,
                f"{make_text(100 + start, start)} so {' '.join(text.split()[start : start + length])} it goes",
            )
            for item_id, text in items
            for start in range(len(text.split()) - length + 1)
        ]

    contaminated = [*make_excerpts(13), *make_excerpts(20)]
    docs = make_corpus(
        spark, enumerate(text for _, text in [*contaminated, *make_excerpts(12)])
    )
    expected = {doc_id: [item_id] for doc_id, (item_id, _) in enumerate(contaminated)}
    assert (
        get_contaminated_docs(find_contamination(docs, benchmark(spark, items)))
        == expected
    )


def test_matches_items_without_spaces_and_warns_on_short_items(spark):
    # Both questions are synthetic.
    question = "哪一条河流经过老城区和磨坊之后流入北方的湖泊"
    unrelated = "哪一座山位于新城区的南方并且常年被积雪覆盖"
    items = benchmark(spark, [(1, question), (2, "two words"), (3, "湖泊")])
    docs = make_corpus(
        spark,
        [
            (1, f"请回答{question[:9]}，{question[9:]}谢谢"),
            (2, unrelated),
            (3, "two words"),
        ],
    )
    with pytest.warns(UserWarning, match=r"Left out 2 .* \[2, 3\]"):
        assert get_contaminated_docs(find_contamination(docs, items)) == {1: [1]}

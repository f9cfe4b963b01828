import random
import re
import string
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from staygauge.llm import queries
from staygauge.llm.components import connected_components
from staygauge.llm.corpus import salted_join
from staygauge.llm.hamming_balls import MAX_VARIANTS_PER_PREFIX, hamming_links
from staygauge.llm.simhash import drop_near_duplicates
from staygauge.session import temporary_settings
from staygauge.sources.tables import create_small_table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_corpus,
    write_data_folder,
    make_text,
    read_document_rows,
    count_values,
)

TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


def reference_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(TO_LOWER))
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(edges) -> set[frozenset]:
    component_by_node: dict[int, frozenset] = {}
    for left, right in edges:
        if right not in component_by_node.get(left, ()):
            merged = component_by_node.get(
                left, frozenset([left])
            ) | component_by_node.get(right, {right})
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def test_groups_match_all_pairs_comparison(spark, data_dir, tmp_path):
    rows = [
        *read_document_rows(spark, data_dir),
        *EDGE_CASE_ROWS,
        (10**6, "Two Words"),
        (10**6 + 1, "two\twords"),
    ]
    fingerprints = [reference_fingerprint(text or "") for _, text in rows]
    components = reference_connected_components(
        pair
        for pair in combinations(set(fingerprints), 2)
        if hamming_distance(*pair) <= 4
    )
    labels = {value: value for value in fingerprints} | {
        value: min(component) for component in components for value in component
    }
    min_doc_ids = {}
    for doc_id, value in sorted(
        (row[0], value) for row, value in zip(rows, fingerprints) if row[0] is not None
    ):
        min_doc_ids.setdefault(labels[value], doc_id)
    expected = Counter(
        (row[0], f"{value:016x}", min_doc_ids.get(labels[value]))
        for row, value in zip(rows, fingerprints)
    )
    with temporary_settings(spark, NO_BROADCASTS):
        result_df = queries.simhash_groups(
            spark, write_data_folder(spark, tmp_path, rows)
        )
    assert (
        components
        and count_values(result_df, "doc_id", "fingerprint", "component_id") == expected
    )


@pytest.mark.parametrize(
    ("max_distance", "max_load"),
    [(4, MAX_VARIANTS_PER_PREFIX), (3, 20_000), (4, 12), (0, 100)],
)
def test_hamming_links_yield_exact_components_regardless_of_prefix_splits(
    spark, max_distance, max_load
):
    rng = random.Random(max_distance)
    values = {
        0,
        2**64 - 1,
        *(rng.getrandbits(64) for _ in range(20)),
        *(1 << bit for bit in range(0, 64, 2)),
    }
    while len(values) < 200:
        values.add(
            rng.choice(sorted(values))
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 6)))
        )
    signed = [value - (value >> 63 << 64) for value in values]
    fingerprints_df = create_small_table(
        spark, [[value] for value in signed], "fingerprint bigint"
    )
    edges = hamming_links(fingerprints_df, max_distance, max_load).collect()
    assert reference_connected_components(edges) == reference_connected_components(
        pair
        for pair in combinations(signed, 2)
        if hamming_distance(*pair) <= max_distance
    )


def test_path_and_star_graphs_each_form_one_component(spark):
    edges = [
        *((node, node + 1) for node in range(40)),
        *((5000, leaf) for leaf in range(1000, 1500)),
    ]
    labels = connected_components(
        create_small_table(spark, edges, "left bigint, right bigint")
    ).collect()
    assert reference_connected_components(labels) == reference_connected_components(
        edges
    )
    assert len({row.label for row in labels}) == 2


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(4000).selectExpr("id", "if(id < 3900, 0, id) AS key")
    shuffle_settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": 16,
    }
    with temporary_settings(spark, NO_BROADCASTS | shuffle_settings):
        joined_df = salted_join(
            skewed_df,
            spark.range(3950).selectExpr("id AS key", "-id AS found"),
            "key",
            "id",
        )
        row_counts = count_values(
            joined_df.selectExpr(
                "spark_partition_id() AS task", "found IS NULL AS lost"
            ),
            "task",
            "lost",
        )
    assert (
        row_counts.total(),
        sum(n for (_, unmatched), n in row_counts.items() if unmatched),
    ) == (4000, 50)
    assert max(row_counts.values()) < 4000 / 3


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text = make_text(1, 3000)
    near_duplicates = [
        (None, text),
        *((doc_id, f"{text} end{doc_id % 7}") for doc_id in range(10, 40)),
    ]
    docs = make_corpus(spark, [*EDGE_CASE_ROWS, *near_duplicates])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [901, 904, 905, 906, 907, 908, 908, None, -5, 10]
    )

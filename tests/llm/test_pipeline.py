from collections import Counter

import pytest

import corpus_pipeline
from staygauge.llm import queries
from tests.llm.samples import EDGE_CASE_ROWS, write_data_folder, make_text, count_values
from tests.support import executed_plan

NATIVE_QUERIES = [
    queries.personal_data_spans,
    queries.license_labels,
    queries.quality_verdicts,
    queries.hilbert_shards,
]
OTHER_QUERIES = [
    queries.secret_spans,
    queries.benchmark_contamination,
    queries.simhash_groups,
    queries.repeated_substrings,
    queries.mixing_rates,
    queries.language_model_scores,
    corpus_pipeline.run,
]
BENCHMARK_ITEM = make_text(5000, 30)


@pytest.fixture(scope="module")
def no_documents(spark, tmp_path_factory):
    return write_data_folder(
        spark, tmp_path_factory.mktemp("no_documents"), [], [(1, BENCHMARK_ITEM)]
    )


@pytest.mark.parametrize(
    "query", NATIVE_QUERIES + OTHER_QUERIES, ids=lambda query: query.__name__
)
def test_empty_corpus_returns_no_rows(spark, no_documents, query):
    result_df = query(spark, no_documents)
    assert "doc_id" in result_df.columns and result_df.collect() == []


@pytest.mark.parametrize("query", NATIVE_QUERIES, ids=lambda query: query.__name__)
def test_native_query_plans_have_no_python_operators(spark, data_dir, query):
    plan = executed_plan(query(spark, data_dir))
    assert not any(
        operator in plan
        for operator in (
            "Python",
            "Pandas",
            "Arrow",
            "ExistingRDD",
            "Cartesian",
            "NestedLoop",
        )
    )


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_leaves_retained_edge_case_rows_unchanged(
    spark, tmp_path, name, stage
):
    input_dir = write_data_folder(
        spark,
        tmp_path,
        EDGE_CASE_ROWS,
        [(1, BENCHMARK_ITEM)],
        [(905, 1, 0), (906, None, None)],
    )
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    result_df = stage(spark, docs, input_dir)
    if name == "sharding":
        result_df, docs = (
            df.drop("shard", "slot", "curve_index") for df in (result_df, docs)
        )
    expected_count = {
        "quality_rules": 8,
        "simhash_near_dedup": 9,
        "source_mixing": 9,
    }.get(name, len(EDGE_CASE_ROWS))
    assert result_df.dtypes == docs.dtypes
    assert result_df.count() == expected_count and Counter(
        result_df.collect()
    ) <= Counter(docs.collect())


def test_pipeline_applies_every_stage(spark, data_dir):
    docs = queries.documents(spark, data_dir)
    row_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        row_counts.append(docs.count())
        docs = spark.createDataFrame(stage(spark, docs, data_dir).toArrow())
    assert (
        row_counts == sorted(set(row_counts), reverse=True)
        and row_counts[0] / 3 < docs.count() < row_counts[-1]
    )

    sharded_df = corpus_pipeline.run(spark, data_dir)
    assert count_values(sharded_df, "doc_id", "text") == count_values(
        docs, "doc_id", "text"
    )
    assert (
        max(count_values(sharded_df, "text").values()) == 1
        and len(count_values(sharded_df, "shard")) == queries.N_SHARDS
    )
    rejected_df = (
        queries.quality_verdicts(spark, data_dir).where("NOT kept").select("doc_id")
    )
    contaminated_df = (
        queries.benchmark_contamination(spark, data_dir)
        .where("contaminated")
        .select("doc_id")
    )
    assert sharded_df.join(rejected_df.union(contaminated_df), "doc_id").isEmpty()

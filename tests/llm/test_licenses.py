from collections import Counter

import pytest

from staygauge.llm import queries
from staygauge.llm.license_templates import NOTICES, Template
from staygauge.llm.licenses import scan_licenses
from staygauge.llm.queries_sql import LICENSE_NAME_PLACES_SQL
from tests.llm.samples import EDGE_CASE_ROWS, make_corpus, write_data_folder, make_text
from tests.support import assert_same_rows, run_sql


def test_query_matches_sql(spark, data_dir):
    result_df = queries.license_labels(spark, data_dir).drop("labels", "score")
    assert_same_rows(result_df.toArrow(), run_sql(data_dir, LICENSE_NAME_PLACES_SQL))


def test_counts_each_license_name_occurrence_once(spark, tmp_path):
    rows = [
        (1, "MIT License; mit_license\nMIT-LICENSE"),
        (2, "the GNU Lesser General Public License, or the Apache License"),
        (3, "submit license, mit licenses, mit é license, MİT license, general public"),
        (4, "mit license"),
        (4, "mit license"),
        (4, "no apache license"),
        (None, "All rights reserved."),
        (5, None),
        (6, make_text(6, 30_000) + " mit license"),
    ]
    assert Counter(
        map(
            tuple,
            queries.license_labels(
                spark, write_data_folder(spark, tmp_path, rows)
            ).collect(),
        )
    ) == {
        (1, 6, 3, 0, 4, "mit", "mit", 1.0): 1,
        (2, 10, 2, 3, 8, "apache,gpl", "apache,gpl,lgpl", 1.0): 1,
        (3, 11, 0, None, None, "", "", 0.0): 1,
        (4, 2, 1, 0, 0, "mit", "mit", 1.0): 2,
        (4, 3, 1, 1, 1, "apache", "apache", 1.0): 1,
        (None, 3, 0, None, None, "", "proprietary", 1.0): 1,
        (5, 0, 0, None, None, "", "", 0.0): 1,
        (6, 30_002, 1, 30_000, 30_000, "mit", "mit", 1.0): 1,
    }


def test_detects_edited_notice_only_when_merging_diagonals(spark):
    words = NOTICES[0].text.replace("/", " ").split()
    edited = [*words[:20], "kindly", "also", *words[20:40], *words[41:]]
    docs = make_corpus(
        spark,
        [
            (1, " ".join([make_text(1, 100), *edited, make_text(2, 50)])),
            (2, " ".join(words[:25])),
        ],
    )
    edited_row, fragment_row = scan_licenses(docs).orderBy("doc_id").collect()
    assert [
        (span.label, span.first_word, span.end_word) for span in edited_row.spans
    ] == [("mit", 100, 100 + len(edited))]
    assert edited_row.spans[0].coverage == pytest.approx(1 - 1 / len(words))
    assert fragment_row.spans == []
    assert scan_licenses(docs, drift=0).where("size(spans) > 0").isEmpty()


def test_handles_edge_case_rows_and_single_word_templates(spark):
    scanned = scan_licenses(
        make_corpus(spark, [*EDGE_CASE_ROWS, (1, "see UNLICENSE")]),
        [Template("free", "Unlicense")],
    ).collect()
    assert Counter(row.doc_id for row in scanned if not row.spans) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert [row.spans[0].first_word for row in scanned if row.spans] == [1]
    with pytest.raises(ValueError, match="at least one word"):
        scan_licenses(make_corpus(spark, []), [Template("none", "...")])

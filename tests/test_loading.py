"""Tests for export file ingestion and the related cleaning jobs, using synthetic data."""

import csv
import datetime
import gzip
import io
import logging
import random
import re
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from staygauge.columns import EXPORT_COLUMNS, RATING
from staygauge.functions.values import MISSING_MARKERS
from staygauge.jobs.preprocess import audit_listings, preprocess_files
from staygauge.operators.audit import UnreadableValuesError
from staygauge.operators.cleaning import CleaningOptions
from staygauge.plans import cleaning, streams
from staygauge.plans.cleaning_sql import PREPROCESS_LISTINGS_SQL
from staygauge.session import temporary_settings
from staygauge.sources import csv_files
from staygauge.sources.csv_files import WHOLE_FILE_BYTES, CsvFiles
from staygauge.sources.listing_csv import parse_files, parse_paths
from staygauge.sources.sinks import write_table
from staygauge.sources.storage import write_json
from staygauge.sources.tables import (
    read_csv,
    read_labelled,
    read_processed,
    create_small_table,
)
from tests.support import assert_same_rows, collect_as_pandas, read_document, run_sql


def _cast_cell(cell: str | None, data_type: str):
    if cell is None or cell in MISSING_MARKERS:
        return None
    if data_type == "string":
        return cell
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cell.strip()):
        return None
    number = Decimal(cell)
    return (
        float(number)
        if data_type == "double"
        else int(number) if number == int(number) else None
    )


def _read_with_csv_module(
    tables_dir: str,
) -> tuple[list[dict], list[dict], list[tuple]]:
    """Use Python's csv module to get the expected records, manifest and positions of records with extra fields."""
    records = []
    manifest = []
    malformed_positions = []
    for file in pq.read_table(f"{tables_dir}/listing_files.parquet").to_pylist():
        text = (file["csv_text"] or "").removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
        header, *rows = list(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        ) or [[]]
        valid_records = [
            {"file_id": file["file_id"], "record_no": record_no}
            | {
                name: _cast_cell(dict(zip(header, cells)).get(name), data_type)
                for name, data_type in EXPORT_COLUMNS.items()
            }
            for record_no, cells in enumerate(rows, 1)
            if len(cells) <= len(header)
        ]
        records += valid_records
        malformed_positions += [
            (file["file_id"], record_no)
            for record_no, cells in enumerate(rows, 1)
            if len(cells) > len(header)
        ]
        manifest.append(
            {
                "file_id": file["file_id"],
                "outcome": (
                    "loaded"
                    if header
                    else "absent" if file["csv_text"] is None else "empty"
                ),
                "n_columns": len(header),
                "n_absent_columns": (
                    len(set(EXPORT_COLUMNS) - set(header)) if header else 0
                ),
                "n_loaded": len(valid_records),
                "n_quarantined": len(rows) - len(valid_records),
                "n_rated": sum(record[RATING] is not None for record in valid_records),
            }
        )
    return records, manifest, malformed_positions


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_records_match_csv_module(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    records, _, _ = _read_with_csv_module(tables_dir)
    actual = cleaning.ingest_listing_files(spark, tables_dir).toArrow()
    assert_same_rows(actual, pa.Table.from_pylist(records, actual.schema))


def test_records_with_extra_fields_are_quarantined_verbatim(spark, odd_dir):
    (actual,) = cleaning.quarantined_records(spark, odd_dir).collect()
    assert [(actual.file_id, actual.record_no)] == _read_with_csv_module(odd_dir)[2]
    assert actual.record == "3,$5,4,x,too many"


def test_streaming_manifest_matches_csv_module(spark, odd_dir):
    actual = streams.stream_ingest_listing_files(spark, odd_dir).toArrow()
    assert_same_rows(actual, pa.Table.from_pylist(_read_with_csv_module(odd_dir)[1]))


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_file_summary_matches_reference_counts(spark, request, tmp_path, folder):
    tables_dir = request.getfixturevalue(folder)
    records, manifest, malformed_positions = _read_with_csv_module(tables_dir)
    raw_listings = [
        record | {"row_id": i, "source_file": str(record["file_id"])}
        for i, record in enumerate(records)
    ]
    schema = pq.read_schema(f"{tables_dir}/raw_listings.parquet")
    pq.write_table(
        pa.Table.from_pylist(raw_listings, schema), tmp_path / "raw_listings.parquet"
    )
    processed = run_sql(tmp_path, PREPROCESS_LISTINGS_SQL)
    n_read = sum(file["outcome"] == "loaded" for file in manifest)
    n_rated = sum(file["n_rated"] for file in manifest)
    edge_case_columns = ["row_id", "id", "price", "log_price", RATING]
    assert cleaning.preprocess_listing_files(spark, tables_dir).first().asDict() == {
        "files_read": n_read,
        "files_skipped": len(manifest) - n_read,
        "rows_quarantined": len(malformed_positions),
        "original_rows": len(records),
        "original_cols": max(file["n_columns"] for file in manifest),
        "rows_dropped_missing_target": len(records) - n_rated,
        "duplicates_removed": n_rated - processed.num_rows,
        "final_rows": processed.num_rows,
        "final_cols": (
            processed.num_columns if folder == "data_dir" else len(edge_case_columns)
        ),
    }


def test_large_file_read_in_splits_preserves_records(spark, tmp_path):
    texts = ["plain", 'say "hi"', "two\nlines", "gap\n\n\nhere\r\n", '"\n"', ","]
    with open(tmp_path / "long.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows(
            [["name", "id"], *([texts[i % 6], i] if i % 50 else [] for i in range(900))]
        )
    (tmp_path / "short.csv").write_text("id\n-1\n")
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        parsed = parse_paths(spark, [str(tmp_path)], whole_file_bytes=100)
    actual = collect_as_pandas(
        parsed.records().select("file_id", "record_no", "id", "name"),
        "file_id",
        "record_no",
    )
    expected = [(i, texts[i % 6]) for i in range(900) if i % 50]
    assert list(zip(actual.id, actual.name)) == [*expected, (-1, None)]
    assert actual.record_no.tolist() == [*range(1, len(expected) + 1), 1]


FILES_SCHEMA = "file_id bigint, file_name string, csv_text string"
EDGE_CASE_CELLS = [
    '5" tv',
    'a""b',
    '"x,y"',
    '"say ""hi"""',
    '"two\nlines"',
    '"\n\n"',
    '"\r\n"",\n"""',
    '"a"b"',
    "",
    "é😀",
]


@pytest.mark.parametrize("by_path", [False, True], ids=["table", "path"])
@pytest.mark.parametrize(
    "whole_file_bytes", [WHOLE_FILE_BYTES, 5_000, 8], ids=["whole", "pieces", "lines"]
)
def test_unescaped_quotes_and_newlines_match_csv_module_at_any_split_size(
    spark, tmp_path, whole_file_bytes, by_path
):
    rng = random.Random(0)
    line_endings = ["\n", "\r\n", "\n\n", "\r"]
    lines = (
        ",".join(rng.choices(EDGE_CASE_CELLS, k=3)) + rng.choice(line_endings)
        for _ in range(1000)
    )
    texts = [
        "\n\na,b,c\n" + "".join(lines) + "no,line,end",
        "\r\n" * 20,
        "c,a,b\n1,2,3\n",
    ]
    for file_id, text in enumerate(texts, 1):
        (tmp_path / f"{file_id}.csv").write_bytes(text.encode("utf-8-sig"))
    files_df = create_small_table(
        spark,
        [(file_id, "made up", text) for file_id, text in enumerate(texts, 1)],
        FILES_SCHEMA,
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        if by_path:
            files = CsvFiles.at_paths(spark, [str(tmp_path)], whole_file_bytes)
        else:
            files = CsvFiles.of_texts(files_df, whole_file_bytes)
        actual = sorted(
            files.cells("abc")
            .selectExpr("file_id", "record_no", "coalesce(header, cells)")
            .collect()
        )
    expected = enumerate(filter(None, csv.reader(io.StringIO(texts[0], newline=""))))
    assert actual[:-3] == [(1, record_no, cells) for record_no, cells in expected]
    assert actual[-3:] == [(2, 0, None), (3, 0, list("cab")), (3, 1, list("231"))]
    assert files.column_names() == list("abc")


def test_path_and_table_sources_return_same_records(spark, data_dir, tmp_path):
    files_df = spark.read.parquet(f"{data_dir}/bulk_listing_files.parquet").where(
        "length(csv_text) > 0"
    )
    for file in files_df.collect():
        (tmp_path / f"{file.file_id:020}.csv").write_bytes(file.csv_text.encode())
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "200000"}):
        parse_results = [
            parse_files(files_df),
            parse_files(files_df, whole_file_bytes=50_000),
            parse_paths(spark, [str(tmp_path)], whole_file_bytes=50_000),
        ]
    expected, *split_results = (
        collect_as_pandas(parsed.listings(), "row_id").drop(
            columns=["row_id", "source_file"]
        )
        for parsed in parse_results
    )
    assert len(expected) and all(map(expected.equals, split_results))


@pytest.mark.parametrize("whole_file_bytes", [WHOLE_FILE_BYTES, 8])
def test_record_with_unclosed_quote_is_quarantined(spark, whole_file_bytes):
    files_df = create_small_table(
        spark, [(1, "made up", 'id,name\n1,fine\n2,"open\n3,lost\n')], FILES_SCHEMA
    )
    parsed = parse_files(files_df, whole_file_bytes=whole_file_bytes)
    assert [row.id for row in parsed.records().collect()] == [1]
    assert [row.record for row in parsed.quarantined().collect()] == [
        '2,"open\n3,lost\n'
    ]


def test_unclosed_quote_raises_when_record_exceeds_size_limit(spark, monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_RECORD_BYTES", 100)
    files_df = create_small_table(
        spark, [(1, "broken.csv", 'id,name\n2,"open\n' + "3,lost\n" * 50)], FILES_SCHEMA
    )
    with pytest.raises(ValueError, match="Record 1 of broken.csv .* unclosed"):
        parse_files(files_df, whole_file_bytes=100)


def test_read_csv_partitions_large_files_and_rejects_malformed_records(spark, tmp_path):
    (tmp_path / "big.csv").write_text(
        "file_id,note\n" + "".join(f'{i},"a\n{i}"\n' for i in range(2000))
    )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "4000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, small_partition_conf):
        df = read_csv(spark, f"{tmp_path}/big.csv", whole_file_bytes=20_000)
        rows = df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert len({row.task for row in rows}) > 2
    assert [row[:2] for row in rows] == [(str(i), f"a\n{i}") for i in range(2000)]
    (tmp_path / "bad.csv").write_text("a,b\n1,2,3\n")
    with pytest.raises(Exception, match="Record 1 of .*bad.csv is malformed"):
        read_csv(spark, f"{tmp_path}/bad.csv").collect()


def test_large_csv_with_single_line_records_skips_materialization(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    cells = [cell for cell in EDGE_CASE_CELLS if "\n" not in cell] + [" "]
    for i, header in enumerate(["\n\na,b,c\n", "c,value,a\r\n", 'a,b,c,value,"d.e"\n']):
        records = (
            ",".join(rng.choices(cells, k=rng.randint(1, 3))) for _ in range(300)
        )
        text = header + "".join(
            record + rng.choice(["\n", "\r\n", "\n\n", "\r"]) for record in records
        )
        (tmp_path / f"{i}.csv").write_bytes(f"{text}no,line,end".encode("utf-8-sig"))
    (tmp_path / "blank.csv").write_text("\n\n")
    whole_file_df = read_csv(spark, str(tmp_path))
    expected = whole_file_df.collect()
    monkeypatch.setattr(csv_files, "materialize", None)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        ordered_df, unordered_df = (
            read_csv(spark, str(tmp_path), 100, preserve_order)
            for preserve_order in (True, False)
        )
        assert (ordered_df.columns, ordered_df.collect()) == (
            whole_file_df.columns,
            expected,
        )
        assert sorted(unordered_df.collect(), key=repr) == sorted(expected, key=repr)
    assert (
        "partitioning("
        not in unordered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_large_csv_keeps_repeated_header_and_reports_malformed_record(spark, tmp_path):
    (tmp_path / "twice.csv").write_text("a,b\n1,2\na,b\n3,4\n")
    assert [row.a for row in read_csv(spark, f"{tmp_path}/twice.csv", 8).collect()] == [
        "1",
        "a",
        "3",
    ]
    (tmp_path / "bad.csv").write_text("a,b\n1,2\n1,2,3\n")
    with pytest.raises(Exception, match="Record 2 of .*bad.csv is malformed"):
        read_csv(spark, f"{tmp_path}/bad.csv", 8).collect()


def test_row_ids_follow_read_order_with_extreme_file_ids(spark):
    files = [(2**63 - 1, "b", "id\n3\n4"), (-(2**63), "a", "id\n1\n2")]
    assert collect_as_pandas(
        parse_files(create_small_table(spark, files, FILES_SCHEMA)).listings(), "row_id"
    ).id.tolist() == [1, 2, 3, 4]


def test_extra_columns_are_reported_or_kept(spark, tmp_path, caplog):
    header = f"id,{RATING},free (365.d),terms,Price,"
    files = [
        (1, "a", f"{header}\n1,4,10,7,1,x\n1,4,N/A,7,1,x"),
        (2, "b", f"{header}\n2,,3,strict,1,x"),
    ]

    def build_job_args(run_name: str) -> tuple:
        return (
            create_small_table(spark, files, FILES_SCHEMA),
            f"{tmp_path}/{run_name}",
            f"{tmp_path}/{run_name}.json",
        )

    summary = preprocess_files(spark, *build_job_args("reported")).summary
    assert (summary["columns_ignored"], summary["final_rows"]) == (
        ["Price", "free (365.d)", "terms"],
        1,
    )
    assert "free (365.d)" in caplog.text
    result = preprocess_files(spark, *build_job_args("kept"), keep_further=True)
    assert result.summary["further_columns"] == {
        "free (365.d)": "numeric",
        "terms": "text",
    }
    assert {row[1:] for row in result.table.collect()} == {
        (1, 10, "7", 4),
        (1, None, "7", 4),
    }


@pytest.fixture
def exports(tmp_path):
    (tmp_path / "north shore.csv").write_text(
        f"id,price,accommodates,host_since,views,{RATING}\n"
        "1,$100.00,4,2020-01-01,7,4.5\n1,$100.00,4,2020-01-01,7,4.5\n2,ask,2,2020-01-11,8,\n3,$1,1,,9,5,surplus\n"
    )
    (tmp_path / "south.csv.gz").write_bytes(
        gzip.compress(f"{RATING},id,host_since\n3,4,2019-12-31\n".encode())
    )
    (tmp_path / "empty.csv").touch()
    return [
        str(tmp_path / name)
        for name in ("north shore.csv", "lost.csv", "south.csv.gz", "empty.csv")
    ]


def test_unions_files_with_different_schemas(spark, tmp_path, exports, caplog):
    with caplog.at_level(logging.WARNING):
        result = preprocess_files(
            spark, exports, f"{tmp_path}/out.csv", f"{tmp_path}/summary.json"
        )
    features = ["host_experience_days", "price_per_person", "log_price"]
    assert result.table.columns == ["row_id", "id", "price", *features, RATING]
    actual_df = result.table.select(
        "id", "host_experience_days", "price_per_person", RATING
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        (1, 10, 25, 4.5),
        (4, 0, None, 3),
    ]
    assert "lost.csv" in caplog.text and "'price': 1" in caplog.text
    summary = read_document(tmp_path / "summary.json")
    assert summary == result.summary
    assert (
        summary["files_read"],
        summary["files_skipped"],
        summary["duplicates_removed"],
    ) == (2, 2, 1)
    assert summary["columns_dropped"] == ["host_since"]
    assert summary["features_created"] == features


def test_cleaning_options(spark, tmp_path, exports):
    options = CleaningOptions(
        True, "full", datetime.date(2020, 2, 1), missing_indicators=True
    )
    output_path, summary_path, quarantine_path = (
        f"{tmp_path}/{name}" for name in ("out", "summary.json", "quarantine")
    )
    result = preprocess_files(
        spark,
        exports,
        output_path,
        summary_path,
        options,
        False,
        {"views": "double"},
        quarantine_path,
    )
    actual_df = result.table.select(
        "id", "host_experience_days", "accommodates", "price_missing", "views"
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        (1, 31, 4, 0, 7),
        (2, 21, 2, 1, 8),
        (4, 32, None, 1, None),
    ]
    assert spark.read.parquet(quarantine_path).count() == 1


def test_strict_mode_raises_on_unparseable_amounts(spark, tmp_path, exports, odd_dir):
    with pytest.raises(UnreadableValuesError, match="1 in price"):
        preprocess_files(
            spark, exports, f"{tmp_path}/out", f"{tmp_path}/summary.json", strict=True
        )
    assert not (tmp_path / "out").exists()
    with pytest.raises(UnreadableValuesError):
        audit_listings(
            spark,
            f"{odd_dir}/raw_listings.parquet",
            f"{tmp_path}/quarantine",
            strict=True,
        )
    assert spark.read.parquet(f"{tmp_path}/quarantine").where("fatal").count() > 0


def test_summary_counts_only_skipped_files_when_none_are_readable(spark, tmp_path):
    summary = preprocess_files(
        spark, f"{tmp_path}/lost.csv", f"{tmp_path}/out.csv", f"{tmp_path}/s.json"
    ).summary
    assert {name: value for name, value in summary.items() if value} == {
        "files_skipped": 1
    }


def test_csv_round_trip_preserves_text_and_numeric_precision(spark, tmp_path):
    rows = [(1, ' a,"b"\n\\ ', 0.1 + 0.2, 7.5, "x"), (2**62, None, None, None, "5")]
    path = f"{tmp_path}/table.csv"
    write_table(
        create_small_table(
            spark,
            rows,
            f"id bigint, city string, {RATING} double, own double, tag string",
        ),
        path,
    )
    assert sorted(map(tuple, read_processed(spark, path).collect())) == rows
    assert read_labelled(spark, path).select("row_id", "id").first().id == 1


def test_writers_do_not_overwrite_existing_data(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    (tmp_path / "table").mkdir()
    write_table(spark.range(50), f"{tmp_path}/table")
    for path in (tmp_path, tmp_path / "notes.txt", tmp_path / "table"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(path))
        with pytest.raises(FileExistsError):
            write_json(spark, str(path), {})
    assert spark.read.parquet(f"{tmp_path}/table").count() == 50
    assert (tmp_path / "notes.txt").read_text() == "keep me"

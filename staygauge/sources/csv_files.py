"""Parse CSV files into records and cells in parallel, using the same grammar regardless of file size.

Spark's built-in reader parses a multiline file in a single task, applies one column order to all files, and can't
distinguish records with too few cells from those with too many. This module parses with JVM regexes instead.

Large files are split into chunks at line boundaries. Whether a chunk starts inside a quoted cell depends on all the
preceding text, so each chunk is parsed for both start states. The actual states are then resolved in file order from
these small summaries, not the text. This requires copying the text; ``CsvLines`` avoids that for single-line records.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    get,
    ifnull,
    inline,
    isnotnull,
    last,
    length,
    lit,
    ltrim,
    max_by,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from staygauge.functions.expressions import ColumnOrName, constant_array, let
from staygauge.operators.lookup import materialize_lookup, join_lookup
from staygauge.operators.ordering import BLOCK, add_row_numbers
from staygauge.operators.partitioning import shuffle_partitions
from staygauge.sources import storage
from staygauge.sources.workspace import truncate_lineage, materialize

WHOLE_FILE_BYTES = 8 << 20
MAX_RECORD_BYTES = 64 << 20
MAX_COLUMNS = 2_000

_PIECES_PER_WHOLE_FILE = 8
_USUAL_LINE_BYTES = 512
_FILE_FIELDS = "struct<file_id: bigint, file_name: string, csv_text: string>"

# Quoting only begins at the start of a cell. Inside quotes, "" escapes a quote, and commas and newlines are literal.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_TEXT}"?)?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_CELL}(?:,{_CELL})*+"
_UNCLOSED_RECORD = rf'\A(?:{_CELL},)*+"{_QUOTED_TEXT}\z'
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def _strip_bom(text: ColumnOrName) -> Column:
    return ltrim(text, lit(_BYTE_ORDER_MARK))


def _split_records(text: Column) -> Column:
    """Split text into records, skipping empty lines and preserving quoted line breaks."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def _ends_inside_quotes(records: Column) -> Column:
    return try_element_at(records, lit(-1)).rlike(_UNCLOSED_RECORD).eqNullSafe(True)


def _unquote(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape doubled quotes. Text after the closing quote is kept as is."""
    inner = substr(cell, lit(2), length(cell) - 2)
    quoted_part, suffix = (
        regexp_extract(cell, rf'(?s)"({_QUOTED_TEXT})"?(.*)', group) for group in (1, 2)
    )
    return (
        when(~cell.startswith('"'), cell)
        .when(cell.endswith('"') & ~inner.contains('"'), inner)
        .otherwise(concat(replace(quoted_part, lit('""'), lit('"')), suffix))
    )


def _split_cells(record: ColumnOrName) -> Column:
    return transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"), 1), _unquote
    )


def _parse_chunk(starts_in_quotes: Column) -> Column:
    """Split a chunk into complete and partial records, prepending a quote to resume inside a quoted cell."""
    return _split_records(concat(when(starts_in_quotes, '"').otherwise(""), "piece"))


def _compute_chunk_start_states(chunks_df: DataFrame) -> DataFrame:
    """Compute each chunk's initial quote state (``starts_inside``) and first record number (``first_record``)."""

    def summarise_chunk(records: Column) -> Column:
        return struct(
            _ends_inside_quotes(records).alias("ends_inside"),
            F.size(records).alias("n_parts"),
        )

    transitions_df = chunks_df.select(
        "file_id",
        "piece_no",
        let(_parse_chunk(lit(False)), summarise_chunk).alias("outside"),
        let(_parse_chunk(lit(True)), summarise_chunk).alias("inside"),
    )
    # Each chunk preserves, toggles or resets the quote state, so the last reset and later toggles determine it.
    preceding = (
        Window.partitionBy("file_id")
        .orderBy("piece_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_toggled = (
        count_if(expr("outside.ends_inside AND NOT inside.ends_inside")).over(preceding)
        % 2
        == 1
    )
    reset_state = expr(
        "if(outside.ends_inside = inside.ends_inside, inside.ends_inside != flipped, null)"
    )
    last_reset_state = (
        last(reset_state, ignorenulls=True).over(preceding).eqNullSafe(True)
    )
    n_records_started = F.sum(
        expr("if(starts_inside, inside.n_parts - 1, outside.n_parts)")
    ).over(preceding)
    first_record = ifnull(n_records_started, lit(0)) - col("starts_inside").cast("int")
    return (
        transitions_df.withColumn("flipped", is_toggled)
        .withColumn("starts_inside", last_reset_state != col("flipped"))
        .select(
            "file_id", "piece_no", "starts_inside", first_record.alias("first_record")
        )
    )


def _assemble_records(chunks_df: DataFrame) -> DataFrame:
    """Reassemble each file's records from line-aligned chunks (``piece``) ordered by ``piece_no``."""
    chunks_df = materialize(chunks_df, "pieces")
    with_state_df = join_lookup(
        chunks_df,
        materialize_lookup(_compute_chunk_start_states(chunks_df)),
        ["file_id", "piece_no"],
    )
    parsed_df = with_state_df.withColumn("parts", _parse_chunk(col("starts_inside")))
    unclosed_index = when(_ends_inside_quotes(col("parts")), F.size("parts") - 1)
    metadata_columns = ("file_id", "file_name", "piece_no")
    parts_df = (
        parsed_df.withColumn("open_part", unclosed_index)
        .select("*", posexplode_outer("parts"))
        .selectExpr(
            *metadata_columns,
            "if(pos IS NULL, 0, first_record + pos) AS record_no",
            "if(pos = 0 AND starts_inside, substr(col, 2), col) AS record",
            "(pos = open_part) IS TRUE AS unclosed",
            "pos = 0 AND starts_inside AS continues",
        )
    )
    parts_df = materialize(parts_df, "record-parts")

    # Group chunks without records with the header, so that even a file of blank lines gets a row 0.
    is_partial = expr("record_no = 0 OR unclosed OR continues")
    parts_by_record = parts_df.where(is_partial).groupBy(
        "file_id", "file_name", "record_no"
    )
    sizes_df = parts_by_record.agg(F.sum(octet_length("record")).alias("size"))
    for row in sizes_df.where(col("size") > MAX_RECORD_BYTES).take(1):
        raise ValueError(
            f"Record {row.record_no} of {row.file_name} has {row.size} bytes; is a quote unclosed?"
        )
    sorted_parts = sort_array(collect_list(struct("piece_no", "record")))["record"]
    reassembled_df = parts_by_record.agg(
        nullif(array_join(sorted_parts, ""), lit("")).alias("record"),
        max_by("unclosed", "piece_no").alias("unclosed"),
    )
    return (
        parts_df.where(~is_partial)
        .select(reassembled_df.columns)
        .unionByName(reassembled_df)
    )


def _with_header_positions(
    files_df: DataFrame, header_record: ColumnOrName, names: Sequence[str]
) -> DataFrame:
    """Add ``n_columns`` and ``places``, the 1-based header position of each name (0 if missing)."""
    positions = transform(
        constant_array(names), lambda name: array_position("header", name).cast("int")
    )
    with_header_df = files_df.withColumn("header", _split_cells(header_record))
    return with_header_df.withColumns(
        {"n_columns": array_size("header"), "places": positions}
    ).drop("header")


def _assign_file_ids(files_df: DataFrame) -> DataFrame:
    partitioned_df = truncate_lineage(
        files_df.repartitionByRange("file_name").withColumn(BLOCK, spark_partition_id())
    )
    return materialize_lookup(
        add_row_numbers(partitioned_df, [], ["file_name"], "file_id", start=1)
    )


@dataclass(frozen=True)
class CsvFiles:
    """Small files as rows of ``file_id``, ``file_name`` and ``csv_text``, plus the records of any large files."""

    short_files: DataFrame
    long_records: DataFrame | None = None

    @classmethod
    def of_texts(
        cls, files_df: DataFrame, whole_file_bytes: int = WHOLE_FILE_BYTES
    ) -> Self:
        """Load a DataFrame of file contents. Files over ``whole_file_bytes`` are chunked and repartitioned first."""
        is_large = (octet_length("csv_text") > whole_file_bytes).eqNullSafe(True)
        if files_df.where(is_large).isEmpty():
            return cls(files_df)
        chunk_pattern = (
            rf"(?s).{{1,{whole_file_bytes // _PIECES_PER_WHOLE_FILE + 1}}}+[^\n]*+\n?"
        )
        exploded_chunks = posexplode(
            regexp_extract_all(_strip_bom("csv_text"), lit(chunk_pattern), 0)
        )
        chunks_df = files_df.where(is_large).select(
            "file_id", "file_name", exploded_chunks.alias("piece_no", "piece")
        )
        repartitioned_df = chunks_df.repartition(
            shuffle_partitions(files_df.sparkSession), "file_id", "piece_no"
        )
        return cls(files_df.where(~is_large), _assemble_records(repartitioned_df))

    @classmethod
    def at_paths(
        cls,
        spark: SparkSession,
        paths: Sequence[str],
        whole_file_bytes: int = WHOLE_FILE_BYTES,
    ) -> Self:
        """Load files, directories or glob patterns. An unmatched path yields a row with a null ``csv_text``.

        File IDs are assigned in name order. Files over ``whole_file_bytes`` are never loaded as a single value.
        """
        sizes = {path: storage.total_size(spark, path) for path in paths}
        placeholder_rows = (
            {
                "file_id": -index,
                "file_name": path,
                "csv_text": None if size is None else "",
            }
            for index, (path, size) in enumerate(sizes.items())
            if not size
        )
        files_df = spark.range(1, numPartitions=1).select(
            inline(constant_array(placeholder_rows, _FILE_FIELDS))
        )
        nonempty_paths = [path for path, size in sizes.items() if size]
        if not nonempty_paths:
            return cls(files_df)

        file_name = col("_metadata.file_path").alias("file_name")
        is_large = col("_metadata.file_size") > whole_file_bytes
        binary_files_df = spark.read.format("binaryFile").load(nonempty_paths)
        file_index_df = _assign_file_ids(
            binary_files_df.select(file_name, is_large.alias("is_long")).distinct()
        )
        file_ids_df = file_index_df.drop("is_long")
        text_df = (
            spark.read.text(nonempty_paths, wholetext=True)
            .where(~is_large)
            .select(file_name, "value")
        )
        files_df = files_df.unionByName(
            join_lookup(
                text_df.withColumnRenamed("value", "csv_text"),
                file_ids_df,
                ["file_name"],
            )
        )
        if file_index_df.where("is_long").isEmpty():
            return cls(files_df)

        lines_per_chunk = (
            whole_file_bytes // _PIECES_PER_WHOLE_FILE // _USUAL_LINE_BYTES + 1
        )
        lines_df = (
            spark.read.text(nonempty_paths, lineSep="\n")
            .where(is_large)
            .select(
                file_name,
                "_metadata.file_block_start",
                monotonically_increasing_id().alias("line_no"),
                "value",
            )
        )
        chunk_key = struct(
            "file_block_start", expr(f"line_no DIV {lines_per_chunk} AS stretch")
        ).alias("piece_no")
        sorted_lines = sort_array(collect_list(struct("line_no", "value")))["value"]
        chunks_df = lines_df.groupBy(file_name, chunk_key).agg(
            concat_ws("\n", sorted_lines, lit("")).alias("piece")
        )
        return cls(
            files_df,
            _assemble_records(join_lookup(chunks_df, file_ids_df, ["file_name"])),
        )

    def column_names(self) -> list[str]:
        """Return the distinct non-empty column names across all headers, in order of first occurrence."""
        first_record = regexp_extract(_strip_bom("csv_text"), _RECORD, 0)
        headers_df = self.short_files.select("file_id", first_record.alias("record"))
        if self.long_records is not None:
            headers_df = headers_df.union(
                self.long_records.where("record_no = 0").select("file_id", "record")
            )
        names_df = headers_df.select(
            "file_id", posexplode(_split_cells("record")).alias("place", "name")
        )
        first_seen_df = (
            names_df.where("name != ''")
            .groupBy("name")
            .agg(F.min(array("file_id", "place")).alias("first"))
        )
        rows = first_seen_df.take(MAX_COLUMNS + 1)
        if len(rows) > MAX_COLUMNS:
            raise ValueError(
                f"The files name more than {MAX_COLUMNS} columns; do some lack their header?"
            )
        return [row.name for row in sorted(rows, key=lambda row: row.first)]

    def cells(self, names: Sequence[str]) -> DataFrame:
        """Return one row per record, with a 1-based ``record_no``, plus a row 0 per file holding its ``header``.

        ``cells`` holds the string value for each of ``names``, or null if missing from the record or its file. Records
        with more cells than their header, or with an unclosed quote, are returned in ``rejected_record`` instead.
        """
        metadata_columns = ("file_id", "file_name", "arrived", "n_columns", "places")
        parsed_df = self.short_files.withColumn(
            "records", _split_records(_strip_bom("csv_text"))
        )
        unclosed_index = when(
            _ends_inside_quotes(col("records")), F.size("records") - 1
        )
        records_df = (
            _with_header_positions(parsed_df, get("records", 0), names)
            .withColumns(
                {"arrived": isnotnull("csv_text"), "open_record": unclosed_index}
            )
            .select(
                *metadata_columns,
                "open_record",
                posexplode_outer("records").alias("pos", "record"),
            )
            .withColumn("unclosed", expr("(pos = open_record) IS TRUE"))
            .selectExpr(
                *metadata_columns,
                "bigint(ifnull(pos, 0)) AS record_no",
                "record",
                "unclosed",
            )
            .repartition("file_id", "record_no")
        )
        if self.long_records is not None:
            headers_df = self.long_records.where("record_no = 0").withColumn(
                "arrived", lit(True)
            )
            layouts_df = _with_header_positions(headers_df, "record", names).select(
                "file_id", "arrived", "n_columns", "places"
            )
            records_df = records_df.unionByName(
                join_lookup(
                    self.long_records, materialize_lookup(layouts_df), ["file_id"]
                )
            )

        is_malformed = "unclosed OR size(own) > n_columns"
        return records_df.withColumn("own", _split_cells("record")).selectExpr(
            "file_id",
            "file_name",
            "arrived",
            "record_no",
            "if(record_no = 0, own, null) AS header",
            f"if({is_malformed}, record, null) AS rejected_record",
            f"if(record_no = 0 OR {is_malformed}, null, transform(places, place -> get(own, place - 1))) AS cells",
        )


@dataclass(frozen=True)
class CsvLines:
    """CSV files with one record per line, which can be read in place regardless of size.

    ``headers`` holds each file's ``file_id``, ``file_name`` and header line (as ``csv_text``).
    """

    lines: DataFrame
    headers: DataFrame

    @classmethod
    def at_path(cls, spark: SparkSession, path: str) -> Self | None:
        """Load ``path``; return None if it is empty or has an unclosed quote, extra cells or a repeated header line."""
        position = struct(
            "_metadata.file_block_start", monotonically_increasing_id().alias("line_no")
        )
        text_df = spark.read.text(path).where("value != ''")
        lines_df = text_df.select(
            col("_metadata.file_path").alias("file_name"),
            position.alias("place"),
            "value",
        )
        headers_df = _assign_file_ids(
            lines_df.groupBy("file_name").agg(
                min_by("value", "place").alias("csv_text")
            )
        )
        column_counts_df = headers_df.withColumn(
            "n_columns", F.size(_split_cells("csv_text"))
        )
        line = col("value")
        n_columns = col("n_columns")
        n_commas = octet_length(line) - octet_length(replace(line, lit(",")))
        has_extra_cells = (n_commas >= n_columns) & (
            F.size(_split_cells(line)) > n_columns
        )
        is_unclosed = line.contains('"') & line.rlike(_UNCLOSED_RECORD)
        flagged_df = join_lookup(lines_df, column_counts_df, ["file_name"]).withColumn(
            "is_odd", has_extra_cells | is_unclosed
        )
        n_malformed, n_headers = flagged_df.agg(
            count_if("is_odd"), count_if(line == col("csv_text"))
        ).first()
        return (
            cls(lines_df, headers_df)
            if not n_malformed and 0 < n_headers == headers_df.count()
            else None
        )

    def column_names(self) -> list[str]:
        return CsvFiles(self.headers).column_names()

    def table(self, in_order: bool) -> DataFrame:
        """Return all named columns as strings, with null for empty or missing cells. Shuffles only if ``in_order``."""
        names = self.column_names()
        default_positions = constant_array(range(1, len(names) + 1), "int")
        layouts_df = _with_header_positions(self.headers, "csv_text", names).withColumn(
            "places", nullif("places", default_positions)
        )
        records_df = join_lookup(
            self.lines, materialize_lookup(layouts_df), ["file_name"]
        ).where("value != csv_text")
        records_df = records_df.orderBy("file_id", "place") if in_order else records_df
        cell_template = "nullif(get(own, ifnull(places[{no}] - 1, {no})), '')"
        columns = [
            expr(cell_template.format(no=index)).alias(name)
            for index, name in enumerate(names)
        ]
        return records_df.withColumn("own", _split_cells("value")).select(columns)

"""Small test corpora. All text is synthetic."""

import random
from collections import Counter
from itertools import product

from pyspark.sql.functions import lit

from staygauge.sources.tables import create_small_table

STOP_WORDS = "the of and to in is that with".split()
# Column names that collide with the operators' internal columns.
CLASHING_NAMES = """
    doc_key row words counts kept n_failed spans fingerprint label copy_no rank starts terms features rate copies
    n_tokens place value shard Slot curve_index _salt dotted.name
""".split()


def make_vocabulary(
    syllables: str = "ba ce di fo gu la me ni po ru sa te",
) -> list[str]:
    return ["".join(parts) for parts in product(syllables.split(), repeat=3)]


def make_text(
    seed: int, n_words: int, vocabulary: list[str] = make_vocabulary()
) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(STOP_WORDS if i % 4 == 0 else vocabulary) for i in range(n_words)
    )


# Nulls, blanks, unusual whitespace and scripts, a very long text, a duplicate row, and one id with two texts.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c "),
    (904, "word"),
    (
        905,
        "ÉCOLE Straße İstanbul 東京 😀 no-break em\x1cunit\x00nul "
        + make_text(905, 30),
    ),
    (906, make_text(906, 30_000)),
    (907, make_text(907, 60)),
    (907, make_text(907, 60)),
    (908, make_text(908, 60)),
    (908, make_text(909, 70)),
    (None, make_text(910, 60)),
    (None, None),
    (-5, make_text(911, 60)),
]


def with_clashing_columns(df):
    return df.select("*", *(lit("own").alias(name) for name in CLASHING_NAMES))


def make_corpus(spark, rows, n_partitions: int = 3):
    """Create a DataFrame of (doc_id, text) rows with an extra column for each name in ``CLASHING_NAMES``."""
    return with_clashing_columns(
        create_small_table(spark, rows, "doc_id bigint, text string")
    ).repartition(n_partitions)


def count_values(df, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in the given columns."""
    return Counter(map(tuple, df.select(*columns).collect()))


def write_data_folder(spark, folder, rows, benchmark=(), labels=()) -> str:
    """Write a data folder with the given (doc_id, text) rows as its documents, leaving some metadata null."""
    documents = [
        (
            doc_id,
            text,
            ("en", "en", "de", None)[i % 4],
            f"site{i % 3}",
            None if text is None else len(text),
        )
        for i, (doc_id, text) in enumerate(rows)
    ]
    for name, records, schema in (
        (
            "documents",
            documents,
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
        ),
        ("benchmark", benchmark, "item_id bigint, text string"),
        ("labels", labels, "doc_id bigint, quality int, toxic int"),
    ):
        with_clashing_columns(create_small_table(spark, records, schema)).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_document_rows(spark, data_dir: str) -> list[tuple]:
    return list(
        map(
            tuple,
            spark.read.parquet(f"{data_dir}/documents.parquet")
            .select("doc_id", "text")
            .collect(),
        )
    )

"""Detect documents that quote or paraphrase a benchmark, using latent semantic retrieval.

Benchmark items and documents are split into passages and compared by cosine similarity in a latent space. Each
candidate is then verified by its longest common subsequence (LCS) of words with the item. A close match is a
quotation, and a looser one is a paraphrase if the item's answer is also present. A long verbatim run is a quotation
however little of the item it covers. Such runs may barely affect the cosine, so they are looked up directly.

The benchmark is the query set. It is processed in blocks of bounded size, each of which is sent to every corpus
partition, so no text is shuffled.
"""

import math
import re
import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from staygauge.llm import batches as arrays
from staygauge.llm import latent_space
from staygauge.llm.corpus import (
    DOC_KEY,
    DOC_KEY_FIELD,
    ROW,
    keyed_rows,
    keyed_texts,
    text_or_empty,
)
from staygauge.llm.latent_space import TERM_TYPE, Passages
from staygauge.llm.plain_words import plain_words
from staygauge.sources.workspace import materialize, scratch_path, short_lived_scratch

_CHUNK_BYTES = 4 << 20
_COSINES_PER_BATCH = 1 << 20
_MATCH_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        "cosine": pa.float64(),
        "lcs_share": pa.float64(),
    }
)
_MATCH_SCHEMA = f"{DOC_KEY_FIELD}, item_id bigint, first_word bigint, cosine double, lcs_share double"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Thai, Lao, Tibetan, Burmese, Khmer, kana and Chinese characters are written without spaces between words.
_UNSPACED = "[฀-႟ក-៿぀-ヿ㐀-鿿豈-﫿\U00020000-\U0003ffff]"
_UNSPACED_RUN_PATTERN = re.compile(f"{_UNSPACED}(?: ?{_UNSPACED})*+")
_CHARS_PER_TERM = 3
_CHARS_PER_WORD = 2


@dataclass(frozen=True)
class DecontaminationOptions:
    """Retrieval settings and match thresholds for benchmark decontamination.

    A passage is a candidate if its cosine is at least ``min_relative_cosine`` times that expected of a quotation.
    It is a quotation if ``quoted_share`` of the item's words occur in order. It is a paraphrase if
    ``paraphrased_share`` of them (at least ``min_paraphrased_words``) occur in order and ``answer_share`` of the
    answer's words occur nearby. A run of ``verbatim_words`` consecutive words from an item always matches,
    regardless of cosine or LCS share. Items shorter than ``min_item_words`` can't be distinguished from ordinary
    prose and are skipped with a warning.
    """

    passage_words: int = 64
    rank: int = 128
    min_relative_cosine: float = 0.35
    quoted_share: float = 0.85
    paraphrased_share: float = 0.5
    min_paraphrased_words: int = 8
    answer_share: float = 0.5
    min_item_words: int = 5
    block_bytes: int = 256 << 10
    seed: int = 42
    verbatim_words: int = 13


def _tokenize(text: str) -> list[bytes]:
    """Split text into normalised words, using character n-grams for scripts written without spaces."""

    def to_char_ngrams(match: re.Match) -> str:
        characters = match[0].replace(" ", "")
        starts = range(max(1, len(characters) - _CHARS_PER_TERM + 1))
        return "".join(
            f" {characters[start : start + _CHARS_PER_TERM]} " for start in starts
        )

    words = plain_words(text)
    if text.isascii():
        return words
    segmented, n_replacements = _UNSPACED_RUN_PATTERN.subn(
        to_char_ngrams, b" ".join(words).decode()
    )
    return segmented.encode().split() if n_replacements else words


def _word_offsets(terms: Sequence[bytes]) -> np.ndarray:
    """Return each term's offset in words, followed by the total. Character n-grams count as fractional words."""
    return np.cumsum(
        [
            0,
            *(
                1 / _CHARS_PER_WORD if _UNSPACED_RUN_PATTERN.match(term.decode()) else 1
                for term in terms
            ),
        ]
    )


class Query(NamedTuple):
    """A benchmark item passage, with a position bitmask per term (``places``) and the set of answer terms."""

    item_id: int | None
    n_words: int
    places: dict[int, int]
    answer: frozenset[int]

    @classmethod
    def of(
        cls, item_id: int | None, terms: Sequence[int], answer: Sequence[int]
    ) -> "Query":
        position_masks: dict[int, int] = {}
        for position, term in enumerate(terms):
            position_masks[term] = position_masks.get(term, 0) | 1 << position
        return cls(item_id, len(terms), position_masks, frozenset(answer))

    def common_subsequence(self, terms: Sequence[int]) -> int:
        """Return the length of the LCS with ``terms``, using a bit-parallel algorithm (Crochemore et al., 2001)."""
        unmatched = full_mask = (1 << self.n_words) - 1
        for position_mask in filter(None, map(self.places.get, terms)):
            matching = unmatched & position_mask
            unmatched = (unmatched + matching | unmatched - matching) & full_mask
        return self.n_words - unmatched.bit_count()


def _verify_candidate(
    query: Query, terms: np.ndarray, start: int, options: DecontaminationOptions
) -> tuple[float, int] | None:
    """Return the LCS share and start offset of the best match near a candidate passage, or None if below threshold.

    The subsequence must fit in a window of 1.5 times the query length, so scattered words don't count as a match.
    """
    region_start = max(0, start - query.n_words)
    region = terms[
        region_start : start + options.passage_words + query.n_words
    ].tolist()
    min_length = options.quoted_share * query.n_words
    if len(query.answer.intersection(region)) >= options.answer_share * len(
        query.answer
    ):
        min_length = min(
            min_length,
            max(
                options.paraphrased_share * query.n_words, options.min_paraphrased_words
            ),
        )
    if (upper_bound := query.common_subsequence(region)) < min_length:
        return None
    best_length, best_offset = 0, 0
    for offset in reversed(
        [offset for offset, term in enumerate(region) if term in query.places]
    ):
        if (
            length := query.common_subsequence(
                region[offset : offset + query.n_words * 3 // 2]
            )
        ) > best_length:
            best_length, best_offset = length, offset
        if best_length == upper_bound:
            break
    return (
        (best_length / query.n_words, region_start + best_offset)
        if best_length >= min_length
        else None
    )


class _Index(NamedTuple):
    """A latent semantic index of one block's queries.

    ``directions`` holds the unit query vectors and ``reach`` the norms of their unnormalised TF-IDF projections.
    """

    idf: np.ndarray
    basis: np.ndarray
    directions: np.ndarray
    reach: np.ndarray

    def candidates(
        self, passages: Passages, min_relative_cosine: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (passage index, query index, cosine) for each candidate pair.

        The threshold is relative to a quotation's cosine: the query's ``reach`` divided by the passage's norm.
        """
        tfidf = passages.weighted(self.idf)
        embeddings = tfidf.times(self.basis)
        batch_size = _COSINES_PER_BATCH // len(self.reach) + 1
        for start in range(0, len(embeddings), batch_size):
            norms = tfidf.norms[start : start + batch_size]
            dot_products = (
                embeddings[start : start + batch_size] * norms[:, None]
            ) @ self.directions
            passage_indices, query_indices = np.nonzero(
                dot_products >= min_relative_cosine * self.reach
            )
            cosines = (
                dot_products[passage_indices, query_indices] / norms[passage_indices]
            )
            yield from zip(
                (passage_indices + start).tolist(),
                query_indices.tolist(),
                cosines.tolist(),
            )

    def cosine(self, terms: np.ndarray, query_idx: int) -> float:
        """Return the cosine similarity between a query and ``terms``, treated as a single passage."""
        tfidf = Passages.cut(
            terms, arrays.lengths_to_offsets([len(terms)]), len(terms), len(terms)
        ).weighted(self.idf)
        return float(tfidf.times(self.basis)[0] @ self.directions[:, query_idx])


def _window_hashes(terms: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(max(0, len(terms) - width + 1), np.uint64)
    for offset in range(width):
        hashes *= _MULTIPLIER
        hashes += terms[offset : offset + len(hashes)]
    return hashes


class _Runs(NamedTuple):
    """An index of the spans of benchmark ``terms`` that count as verbatim runs, sorted by their prefix ``hashes``.

    ``places`` holds each span's start offset, end offset and query index.
    """

    terms: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    n_words: int

    @classmethod
    def of(
        cls,
        items: Sequence[Row],
        terms: np.ndarray,
        query_starts: np.ndarray,
        n_words: int,
    ) -> "_Runs":
        item_spans, item_offset = [], 0
        for item in items:
            word_offsets = _word_offsets(_tokenize(item.text))
            ends = np.searchsorted(word_offsets, word_offsets + n_words)
            starts = np.flatnonzero(ends < len(word_offsets))
            item_spans.append(item_offset + np.column_stack([starts, ends[starts]]))
            item_offset += len(word_offsets) - 1
        starts, ends = np.concatenate(item_spans).T
        spans = np.column_stack(
            [starts, ends, np.searchsorted(query_starts, starts, side="right") - 1]
        )
        hashes = _window_hashes(terms, n_words)[starts]
        order = np.argsort(hashes, kind="stable")
        return cls(terms, hashes[order], spans[order], n_words)

    def found_in(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], int]:
        """Map each matching (text index, query index) pair to the offset of its first verbatim run in the text."""
        hashes = _window_hashes(terms, self.n_words)
        matches = {}
        hits = np.flatnonzero(
            pc.is_in(pa.array(hashes), pa.array(self.hashes)).to_numpy(
                zero_copy_only=False
            )
        )
        text_indices = np.searchsorted(offsets, hits, side="right") - 1
        lows, highs = (
            np.searchsorted(self.hashes, hashes[hits], side=side)
            for side in ("left", "right")
        )
        for hit, text_idx, low, high in zip(hits, map(int, text_indices), lows, highs):
            suffix = terms[hit : offsets[text_idx + 1]]
            for start, end, query_idx in self.places[low:high].tolist():
                if (text_idx, query_idx) not in matches and np.array_equal(
                    suffix[: end - start], self.terms[start:end]
                ):
                    matches[text_idx, query_idx] = int(hit - offsets[text_idx])
        return matches


def _to_term_ids(
    texts: Sequence[str], vocabulary: dict[bytes, int]
) -> tuple[np.ndarray, np.ndarray]:
    term_ids = [
        np.fromiter(map(vocabulary.get, _tokenize(text), repeat(0)), TERM_TYPE)
        for text in texts
    ]
    return np.concatenate(term_ids), arrays.lengths_to_offsets(
        [len(terms) for terms in term_ids]
    )


def _encode(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Encode documents as packed term ids and materialize them so later passes don't repeat tokenization."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.text_chunks(batches, _CHUNK_BYTES):
            terms = arrays.pack(*_to_term_ids(chunk["text"].to_pylist(), vocabulary))
            yield pa.record_batch({DOC_KEY: chunk[DOC_KEY], "terms": terms})

    return materialize(
        keyed_texts(docs).mapInArrow(
            encode_partition, f"{DOC_KEY_FIELD}, terms binary"
        ),
        "terms",
    )


def _build_index(
    corpus: DataFrame,
    items: Sequence[Row],
    vocabulary: dict[bytes, int],
    options: DecontaminationOptions,
) -> tuple[list[Query], _Index, _Runs]:
    width = options.passage_words
    frequencies = latent_space.passage_frequencies(corpus, len(vocabulary) + 1, width)
    idf = latent_space.inverse_frequencies(frequencies)
    terms, offsets = _to_term_ids([item.text for item in items], vocabulary)
    passages = Passages.cut(terms, offsets, width, width // 2)

    def build_query(item_idx: int, start: int) -> Query:
        query_terms = terms[offsets[item_idx] : offsets[item_idx + 1]][
            start : start + width
        ].tolist()
        content_words = np.compress(
            2 * idf[query_terms] >= idf[query_terms].max(), query_terms
        ).tolist()
        answer_terms = [vocabulary[word] for word in _tokenize(items[item_idx].answer)]
        return Query.of(
            items[item_idx].item_id, query_terms, answer_terms or content_words
        )

    tfidf = passages.weighted(idf)
    basis = latent_space.latent_basis(
        corpus, frequencies[0], tfidf, idf, options.rank, options.seed
    )
    embeddings = tfidf.times(basis)
    norms = np.linalg.norm(embeddings, axis=1)
    queries = list(map(build_query, passages.text_no, passages.start))
    runs = _Runs.of(
        items, terms, offsets[passages.text_no] + passages.start, options.verbatim_words
    )
    return (
        queries,
        _Index(
            idf, basis, np.ascontiguousarray(embeddings.T / norms), norms * tfidf.norms
        ),
        runs,
    )


def _search(
    corpus: DataFrame,
    queries: Sequence[Query],
    index: _Index,
    runs: _Runs,
    options: DecontaminationOptions,
) -> DataFrame:
    broadcast_indexes = corpus.sparkSession.sparkContext.broadcast((index, runs))
    width = options.passage_words

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latent_index, verbatim_index = broadcast_indexes.value
        for chunk, terms, offsets in latent_space.term_chunks(batches):
            passages = Passages.cut(terms, offsets, width, width // 2)
            matches: dict[tuple[int, int], tuple] = {}
            for passage_idx, query_idx, cosine in latent_index.candidates(
                passages, options.min_relative_cosine
            ):
                text_idx, query = int(passages.text_no[passage_idx]), queries[query_idx]
                best_share = (
                    matches[text_idx, query_idx][-1]
                    if (text_idx, query_idx) in matches
                    else 0
                )
                if best_share < 1:
                    text_terms = terms[offsets[text_idx] : offsets[text_idx + 1]]
                    match = _verify_candidate(
                        query, text_terms, int(passages.start[passage_idx]), options
                    )
                    if match and match[0] > best_share:
                        matches[text_idx, query_idx] = (
                            query.item_id,
                            match[1],
                            cosine,
                            match[0],
                        )
            for (text_idx, query_idx), first_word in verbatim_index.found_in(
                terms, offsets
            ).items():
                if (text_idx, query_idx) not in matches:
                    query = queries[query_idx]
                    suffix = terms[
                        offsets[text_idx] + first_word : offsets[text_idx + 1]
                    ]
                    lcs_share = (
                        query.common_subsequence(
                            suffix[: query.n_words * 3 // 2].tolist()
                        )
                        / query.n_words
                    )
                    cosine = latent_index.cosine(suffix[:width], query_idx)
                    matches[text_idx, query_idx] = (
                        query.item_id,
                        first_word,
                        cosine,
                        lcs_share,
                    )
            keys = chunk[DOC_KEY].take(
                pa.array([text_idx for text_idx, _ in matches], pa.int64())
            )
            yield pa.RecordBatch.from_struct_array(
                pa.array(matches.values(), _MATCH_TYPE)
            ).add_column(0, DOC_KEY, keys)

    return corpus.mapInArrow(search_partition, _MATCH_SCHEMA)


def _count_words(text: str) -> float:
    return max(len(plain_words(text)), _word_offsets(_tokenize(text))[-1])


def _blocks(
    benchmark: DataFrame, options: DecontaminationOptions
) -> Iterator[list[Row]]:
    """Hash-partition items into blocks of about ``block_bytes``, dropping duplicates and items that are too short."""
    answer = (
        col("answer").cast("string") if "answer" in benchmark.columns else lit(None)
    )
    items = benchmark.select(
        col("item_id").cast("bigint"),
        text_or_empty().alias("text"),
        coalesce(answer, lit("")).alias("answer"),
    )
    n_bytes = (
        items.agg(F.sum(octet_length("text") + octet_length("answer"))).first()[0] or 0
    )
    n_blocks = math.ceil(n_bytes / options.block_bytes)
    n_skipped, skipped_ids = 0, set()
    for block_idx in range(n_blocks):
        block = set(
            items.where(
                pmod(xxhash64(*items.columns), lit(n_blocks)) == block_idx
            ).collect()
        )
        short_items = {
            item for item in block if _count_words(item.text) < options.min_item_words
        }
        n_skipped += len(short_items)
        skipped_ids.update(
            item.item_id for item in short_items if item.item_id is not None
        )
        if valid_items := block - short_items:
            yield sorted(valid_items, key=lambda item: (item.text, item.answer))
    if n_skipped:
        warnings.warn(
            f"Left out {n_skipped} benchmark item(s) of fewer than {options.min_item_words} words, "
            f"with the ids {sorted(skipped_ids)}",
            stacklevel=2,
        )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    options: DecontaminationOptions = DecontaminationOptions(),
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item passage.

    The columns are ``doc_key``, ``item_id``, ``first_word`` (the match's start offset), ``cosine`` and
    ``lcs_share`` (the fraction of the passage's words matched in order).

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. A missing answer falls back to the passage's
    content words: those with at least half the IDF of its rarest word.
    """
    spark = docs.sparkSession
    match_dfs = [
        spark.range(0).select(inline(lit(None).cast(f"array<struct<{_MATCH_SCHEMA}>>")))
    ]
    for items in _blocks(benchmark, options):
        words = sorted(
            {
                word
                for item in items
                for text in (item.text, item.answer)
                for word in _tokenize(text)
            }
        )
        vocabulary = {word: term_id for term_id, word in enumerate(words, 1)}
        path = scratch_path(spark, "matches")
        with short_lived_scratch(spark):
            corpus = _encode(docs, vocabulary)
            _search(
                corpus, *_build_index(corpus, items, vocabulary, options), options
            ).write.parquet(path)
        match_dfs.append(spark.read.schema(_MATCH_SCHEMA).parquet(path))
    return reduce(DataFrame.unionByName, match_dfs)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    options: DecontaminationOptions = DecontaminationOptions(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, sorted ``item_ids``, and highest ``lcs_share`` and ``cosine``.

    Matching ignores case and punctuation. Null and empty texts are never flagged, and an empty benchmark flags
    nothing. Long documents and items are not truncated. Tied items are all listed, except that a null item id only
    sets the flag. Rows with null ids and duplicate rows are preserved, empty input gives an empty result, and other
    columns are ignored.
    """
    matches_by_doc = find_benchmark_matches(docs, benchmark, options).groupBy(DOC_KEY)
    match_summary = matches_by_doc.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("lcs_share").alias("lcs_share"),
        F.max("cosine").alias("cosine"),
    )
    return (
        keyed_texts(docs)
        .join(match_summary, DOC_KEY, "left")
        .select(
            f"{DOC_KEY}.doc_id",
            col("item_ids").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            "lcs_share",
            "cosine",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    options: DecontaminationOptions = DecontaminationOptions(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, preserving all input columns regardless of their names."""
    contaminated = materialize(
        find_benchmark_matches(docs, benchmark, options).select(DOC_KEY).distinct(),
        "contaminated",
    )
    return keyed_rows(docs).join(contaminated, DOC_KEY, "anti").select(f"{ROW}.*")

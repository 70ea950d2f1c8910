"""Detect benchmark contamination in training documents.

Benchmark items are indexed with BM25, and every passage of every document is run as a query against the index. Each
index entry's weights are normalized to sum to 1, so a score is the fraction of the entry's BM25 weight found in the
passage and one threshold works for items of any length. BM25 ignores word order, so candidates are verified by the
word n-gram overlap of their question and answer with the document. Matching ignores case and punctuation.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from vitalspark.functions.sql import to_columns
from vitalspark.llm.arrays import distinct, lengths_to_row_indices, concat_ranges
from vitalspark.llm.bm25 import BlockMaxIndex, term_weight
from vitalspark.llm.staging import stage, exclude_doc_ids
from vitalspark.llm.words import Words, sanitize_text_sql, split_words, iter_text_chunks

_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "score": pa.float64(),
        "first_word": pa.int64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds and size limits for leak detection.

    Items are split into index entries of up to ``entry_words`` words. Passages are twice as long and overlap by half,
    so a copied entry always fits within one passage. An item is a candidate if a passage scores at least ``min_score``
    on one of its entries. It is a leak if n-grams of ``run_words`` words shared with the document cover at least
    ``min_overlap`` of both the question and the answer, or ``min_question_overlap`` of the question alone.

    The index sent to each task is limited to roughly ``index_words`` words. Larger benchmarks are split into shards,
    each requiring a pass over the documents. Sharding does not affect the result.
    """

    entry_words: int = 64
    min_score: float = 0.5
    run_words: int = 3
    min_overlap: float = 0.5
    min_question_overlap: float = 0.8
    index_words: int = 1_000_000


class _BenchmarkShard(NamedTuple):
    """A BM25 index, a mapping from its entries to rows of ``items``, and the items with their word hashes."""

    index: BlockMaxIndex
    item_rows: np.ndarray
    items: pa.Table


def find_leaks(
    documents: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per document and benchmark item leaked into it. Clean documents produce no rows.

    ``items`` must have ``item_id`` and either ``text`` or both ``question`` and ``answer``. For ``text``, the answer
    is whatever follows the last question mark or "Answer:", falling back to the last third of the words.

    The output columns are ``doc_id``, ``item_id``, ``score`` (the best BM25 score), ``first_word`` (the word offset of
    the first passage with that score), ``question_overlap`` and ``answer_overlap``. A question or answer with no words
    has a null overlap and is not required to match. Null and empty texts never match, identical items are
    deduplicated, rows with null or duplicate ids are searched individually, and extra columns are ignored. The
    documents are not shuffled.
    """
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", f"{sanitize_text_sql('text')} AS text"
    )
    schema = from_arrow_schema(_LEAK_SCHEMA)
    shard_results = [
        texts.mapInArrow(
            partial(_search_batches, benchmark=benchmark, settings=settings), schema
        )
        for benchmark in _build_benchmark_shards(_hash_items(items), settings)
    ]
    if not shard_results:
        return documents.sparkSession.createDataFrame(_LEAK_SCHEMA.empty_table())
    return reduce(DataFrame.union, shard_results).where(
        f"least(question_overlap, answer_overlap) >= {settings.min_overlap}"
        f" OR question_overlap >= {settings.min_question_overlap}"
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop documents that contain leaks, preserving all columns.

    Rows with the same id are dropped together. Rows with a null id are always kept.
    """
    return exclude_doc_ids(documents, find_leaks(documents, items, settings))


def tokenize_normalized(texts: pa.Array) -> Words:
    """Split each text into NFKC-normalized, case-folded alphanumeric tokens."""
    words = split_words(texts)
    normalized = unicodedata.normalize(
        "NFKC", "\n".join(words.vocabulary.to_pylist())
    ).casefold()
    return words.rewritten(
        pa.array(re.sub(r"[^\w\n]+", " ", normalized).split("\n"), pa.string())
    )


def _hash_items(items: DataFrame) -> DataFrame:
    """Return distinct items with a surrogate key ``item``, hashed ``words`` and the question word count ``asked``."""
    if "text" not in items.columns:
        qa_pairs = items.select("item_id", "question", "answer")
        question_length_sql = "size(question)"
    else:
        question_sql = r"regexp_extract(text, '(?is)^.*(?:\\?|\\banswer\\s*:)', 0)"
        qa_pairs = items.selectExpr("item_id", "text", f"{question_sql} AS question")
        qa_pairs = qa_pairs.selectExpr(
            "item_id", "question", "substring(text, length(question) + 1) AS answer"
        )
        question_length_sql = (
            "IF(size(question) > 0, size(question), int(ceil(size(answer) * 2 / 3)))"
        )
    text_exprs = (
        f"{sanitize_text_sql(column)} AS {column}" for column in ("question", "answer")
    )
    hashed_items = (
        qa_pairs.selectExpr("bigint(item_id) AS item_id", *text_exprs)
        .distinct()
        .mapInArrow(
            _hash_item_batches,
            "item_id bigint, question array<bigint>, answer array<bigint>",
        )
        .selectExpr(
            "item_id", "question || answer AS words", f"{question_length_sql} AS asked"
        )
        .where("size(words) > 0")
    )
    return stage(
        hashed_items.selectExpr("monotonically_increasing_id() AS item", "*"),
        "benchmark-items",
    )


def _hash_item_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = {"item_id": batch["item_id"]}
        for name in ("question", "answer"):
            words = tokenize_normalized(batch[name])
            columns[name] = pa.ListArray.from_arrays(
                words.bounds, words.hashes().view(np.int64)[words.codes]
            )
        yield pa.record_batch(columns)


def _build_benchmark_shards(
    items: DataFrame, settings: LeakSettings
) -> Iterator[_BenchmarkShard]:
    """Compute BM25 term weights over the whole benchmark, then collect it to the driver in size-bounded shards."""
    num_pieces_sql = f"int(ceil(size(words) / {settings.entry_words}))"
    start, end = (
        f"int({piece} * bigint(size(words)) DIV {num_pieces_sql})"
        for piece in ("piece", "(piece + 1)")
    )
    entries = items.selectExpr(
        "*", f"explode(sequence(0, {num_pieces_sql} - 1)) AS piece"
    )
    entries = entries.selectExpr(
        "item", "piece", f"slice(words, {start} + 1, {end} - {start}) AS words"
    )
    num_entries, total_words = items.agg(
        *to_columns(f"sum({num_pieces_sql})", "sum(size(words))")
    ).first()
    if not num_entries:
        return
    terms = entries.selectExpr(
        "*", "explode(array_distinct(words)) AS term"
    ).selectExpr(
        "item",
        "piece",
        "term",
        "size(words) AS length",
        "size(filter(words, w -> w = term)) AS times",
    )
    weight_sql = term_weight(
        "times", "length", "count", num_entries, total_words / num_entries
    )
    postings = terms.join(
        stage(terms.groupBy("term").count(), "benchmark-terms"), "term"
    )
    postings = postings.selectExpr("item", "piece", "term", f"{weight_sql} AS weight")
    num_shards = -(-total_words // settings.index_words)
    for shard_id in range(num_shards):
        shard_filter = f"pmod(xxhash64(item), {num_shards}) = {shard_id}"
        if len(shard_postings := postings.where(shard_filter).toArrow()):
            yield _build_benchmark_shard(
                shard_postings, items.where(shard_filter).toArrow().sort_by("item")
            )


def _build_benchmark_shard(postings: pa.Table, items: pa.Table) -> _BenchmarkShard:
    item, piece, term, weight = (column.to_numpy() for column in postings.columns)
    keys, entry_ids = np.unique(
        np.column_stack((item, piece)), axis=0, return_inverse=True
    )
    index = BlockMaxIndex(
        term, entry_ids, weight / np.bincount(entry_ids, weight)[entry_ids]
    )
    return _BenchmarkShard(
        index,
        np.searchsorted(items["item"].to_numpy(), keys[:, 0]),
        items.combine_chunks(),
    )


def _search_batches(
    batches: Iterator[pa.RecordBatch],
    benchmark: _BenchmarkShard,
    settings: LeakSettings,
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = tokenize_normalized(chunk["text"])
        hashes = words.hashes().view(np.int64)
        rows = []
        for doc_row, hits in _retrieve_candidates(
            words, benchmark.index.terms_of(hashes), benchmark, settings
        ).items():
            doc_tokens = hashes[
                words.codes[words.bounds[doc_row] : words.bounds[doc_row + 1]]
            ]
            for item_row, (score, first_word) in hits.items():
                (item,) = benchmark.items.slice(item_row, 1).to_pylist()
                qa_tokens = (
                    item["words"][: item["asked"]],
                    item["words"][item["asked"] :],
                )
                overlaps = (
                    compute_ngram_overlap(tokens, doc_tokens, settings.run_words)
                    for tokens in qa_tokens
                )
                values = (
                    chunk["doc_id"][doc_row].as_py(),
                    item["item_id"],
                    score,
                    first_word,
                    *overlaps,
                )
                rows.append(dict(zip(_LEAK_SCHEMA.names, values, strict=True)))
        yield pa.RecordBatch.from_pylist(rows, _LEAK_SCHEMA)


def _retrieve_candidates(
    words: Words,
    term_id_by_word: np.ndarray,
    benchmark: _BenchmarkShard,
    settings: LeakSettings,
) -> dict[int, dict[int, tuple[float, int]]]:
    """Return the best score that meets the threshold and its passage offset, keyed by document row, then item row."""
    stride = settings.entry_words
    num_terms = len(benchmark.index.hashes)
    passage_counts = np.maximum(-(-words.lengths // stride) - 1, 1)
    doc_rows = lengths_to_row_indices(passage_counts)
    offsets = concat_ranges(0, passage_counts) * stride
    lengths = np.minimum(words.lengths[doc_rows] - offsets, 2 * stride)
    term_ids = term_id_by_word[words.codes][
        concat_ranges(words.bounds[doc_rows] + offsets, lengths)
    ]
    passage_term_keys = distinct(
        (lengths_to_row_indices(lengths) * num_terms + term_ids)[term_ids >= 0]
    )
    bounds = np.searchsorted(
        passage_term_keys, np.arange(len(doc_rows) + 1) * num_terms
    )
    best_hits = defaultdict(dict)
    for passage, entry, score in benchmark.index.search(
        passage_term_keys % num_terms, bounds, settings.min_score
    ):
        hits = best_hits[int(doc_rows[passage])]
        item_row = int(benchmark.item_rows[entry])
        if round(score, 9) > hits.get(item_row, (0, 0))[0]:
            hits[item_row] = round(score, 9), int(offsets[passage])
    return best_hits


def compute_ngram_overlap(
    tokens: list[int], doc_tokens: np.ndarray, ngram_size: int
) -> float | None:
    """Return the fraction of ``tokens`` covered by n-grams that also occur in the document, or None if empty.

    A sequence shorter than ``ngram_size`` is treated as a single n-gram.
    """
    if not tokens:
        return None
    size = min(ngram_size, len(tokens))
    if len(doc_tokens) < size:
        return 0.0
    doc_ngrams = np.lib.stride_tricks.sliding_window_view(doc_tokens, size)
    candidate_mask = np.lib.stride_tricks.sliding_window_view(
        np.isin(doc_tokens, tokens), size
    ).all(axis=1)
    candidates = set(map(tuple, doc_ngrams[candidate_mask].tolist()))
    starts = (
        start
        for start in range(len(tokens) - size + 1)
        if tuple(tokens[start : start + size]) in candidates
    )
    return len({start + offset for start in starts for offset in range(size)}) / len(
        tokens
    )

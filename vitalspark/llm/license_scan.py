"""License notice detection using an exact set-similarity join of text blocks and templates, in pure Spark SQL.

*Containment* is the fraction of a template's distinct words that occur in a block. Given a minimum overlap of
``needed`` words, and words ordered by ascending corpus frequency, a matching pair must pass three filters:

* length filter: the block has at least ``needed`` words from the template vocabulary;
* prefix filter: the first shared word is among the first ``size - needed + 1`` words of each set;
* positional filter: at every shared word, enough words remain in both sets to reach ``needed``.

The filters come from "Efficient Similarity Joins for Near Duplicate Detection" (Xiao et al., 2008). They produce
no false negatives, and the remaining candidate pairs are verified against the full sets.
"""

import json
import re
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.sql import (
    to_columns,
    let,
    listed,
    eval_once,
    string_list,
    string_literal,
)
from vitalspark.llm.license_templates import LICENSE_KEYWORDS, LICENSE_TEMPLATES
from vitalspark.llm.staging import stage

# Any non-alphanumeric ASCII character is a word delimiter.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Cap the total template length, because templates are broadcast and their words are collected to the driver.
MAX_TEMPLATE_WORDS = 200_000

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class LicenseCatalog:
    """License phrases mapped to labels, templates grouped by label, and the minimum containment in percent.

    Blocks are sliding windows of ``2 * stride`` words that start every ``stride`` words, so any run of ``stride``
    consecutive words falls within a single block. Split longer license texts into multiple templates.
    """

    phrases: Mapping[str, str] = field(default_factory=LICENSE_KEYWORDS.copy)
    templates: Mapping[str, Sequence[str]] = field(
        default_factory=LICENSE_TEMPLATES.copy
    )
    percent: int = 90
    stride: int = 48

    def __post_init__(self):
        lengths = [
            len(words_of(text)) for texts in self.templates.values() for text in texts
        ]
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")
        if not self.phrases or not all(map(words_of, self.phrases)):
            raise ValueError("Give at least one phrase, and none without words")
        if not lengths or not all(0 < length <= self.stride for length in lengths):
            raise ValueError(
                f"Give at least one template, each of 1 to {self.stride} words"
            )
        if sum(lengths) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"The templates may have {MAX_TEMPLATE_WORDS} words in all"
            )

    def word_sets(self) -> list[tuple[str, frozenset[str]]]:
        """Return the label and distinct words of each template."""
        return [
            (label, frozenset(words_of(text)))
            for label, texts in self.templates.items()
            for text in texts
        ]

    def needed(self, words: frozenset[str]) -> int:
        """Return the minimum number of a template's words that a block must contain to match."""
        return -(-len(words) * self.percent // 100)


def words_of(text: str) -> list[str]:
    """Split a phrase or template into words, lowercasing ASCII letters only."""
    return re.findall(WORD_PATTERN, text.translate(_ASCII_LOWERCASE_TABLE))


def scan_licenses(
    documents: DataFrame, catalog: LicenseCatalog | None = None
) -> DataFrame:
    """Scan rows of ``doc_id`` and ``text``, returning ``doc_id``, ``n_words``, ``mentions`` and ``matches``.

    ``mentions`` lists the zero-based ``word`` offset and ``label`` of each phrase occurrence. ``matches`` lists
    the ``word`` offset of each block that matches a template, with the ``label`` and ``containment``.
    A match is ``outranked`` if the same block has equal or higher containment for a longer template that has a
    different label and subsumes this one, as "CC BY-NC" subsumes "CC BY".

    Null or empty text yields zero words and two empty arrays. Rows with null or duplicate ids are scanned
    independently, and extra columns are ignored.
    """
    catalog = catalog or LicenseCatalog()
    vocabulary = sorted(set().union(*(words for _, words in catalog.word_sets())))
    scanned = stage(_scan_documents(documents, catalog, vocabulary), "license-blocks")
    blocks = scanned.selectExpr("row_id", "posexplode(blocks) AS (block, words)")
    matches = _find_containing_blocks(
        blocks, catalog, _rank_words_by_frequency(blocks, vocabulary)
    )
    is_outranked = "o.block = m.block AND o.containment >= m.containment AND array_contains(m.included_in, o.template)"
    match_expr = (
        f"named_struct('word', bigint(m.block) * {catalog.stride}, 'label', m.label, 'containment', m.containment,"
        f" 'outranked', exists(found, o -> {is_outranked}))"
    )
    matches_by_row = (
        matches.groupBy("row_id", "block")
        .agg(
            *to_columns(
                "collect_list(struct(block, template, label, containment, included_in)) AS found"
            )
        )
        .groupBy("row_id")
        .agg(
            *to_columns(
                f"sort_array(flatten(collect_list(transform(found, m -> {match_expr})))) AS matches"
            )
        )
    )
    joined = scanned.join(matches_by_row, "row_id", "left")
    return joined.selectExpr(
        "doc_id", "n_words", "mentions", "coalesce(matches, array()) AS matches"
    )


def _scan_documents(
    documents: DataFrame, catalog: LicenseCatalog, vocabulary: Sequence[str]
) -> DataFrame:
    """Extract mentions and blocks in one pass. Blocks keep only template words, since no others affect containment."""
    # lower() also changes non-ASCII letters, so use it only on ASCII-only words.
    lowercased = (
        "IF(length(w) = octet_length(w), lower(w),"
        f" translate(w, '{string.ascii_uppercase}', '{string.ascii_lowercase}'))"
    )
    words = f"transform(regexp_extract_all(coalesce(text, ''), {string_literal(WORD_PATTERN)}, 0), w -> {lowercased})"
    stride_words = (
        f"transform(sequence(s, s + {catalog.stride - 1}), i -> get(words, i))"
    )
    vocab_words = (
        f"array_distinct(filter({stride_words}, w -> w IN ({string_list(vocabulary)})))"
    )
    half_blocks = f"transform(sequence(0, greatest(size(words) - 1, 0), {catalog.stride}), s -> {vocab_words})"
    blocks = "transform(sequence(0, greatest(size(h) - 2, 0)), i -> array_union(h[i], coalesce(get(h, i + 1), array())))"
    return documents.selectExpr("doc_id", f"{eval_once(words)} AS words").selectExpr(
        "monotonically_increasing_id() AS row_id",
        "doc_id",
        "bigint(size(words)) AS n_words",
        f"sort_array(concat({listed(_mentions_expr(*entry) for entry in catalog.phrases.items())})) AS mentions",
        f"{let('h', half_blocks, blocks)} AS blocks",
    )


def _mentions_expr(phrase: str, label: str) -> str:
    word_literals = [string_literal(word) for word in words_of(phrase)]
    is_match = " AND ".join(
        f"get(words, i + {offset}) = {word}"
        for offset, word in enumerate(word_literals)
    )
    positions = f"filter(sequence(0, size(words) - 1), i -> {is_match})"
    mentions = f"transform({positions}, i -> named_struct('word', bigint(i), 'label', {string_literal(label)}))"
    return f"IF(array_contains(words, {word_literals[-1]}), {mentions}, array())"


def _rank_words_by_frequency(
    blocks: DataFrame, vocabulary: Sequence[str]
) -> dict[str, int]:
    """Rank template words by the number of blocks in the corpus that contain them, rarest first."""
    frequency = dict(
        blocks.selectExpr("explode(words) AS word").groupBy("word").count().collect()
    )
    return {
        word: rank
        for rank, word in enumerate(
            sorted(vocabulary, key=lambda word: frequency.get(word, 0))
        )
    }


def _build_template_prefixes(
    spark: SparkSession, catalog: LicenseCatalog, ranks: Mapping[str, int]
) -> DataFrame:
    """Build the prefix index, with one row per template and prefix word. Its size is bounded by the catalog."""
    templates = catalog.word_sets()
    rows = []
    for template_id, (label, words) in enumerate(templates):
        sorted_words, min_overlap = sorted(words, key=ranks.get), catalog.needed(words)
        included_in = [
            other_id
            for other_id, (other_label, other_words) in enumerate(templates)
            if other_label != label
            and len(other_words) > len(words)
            and len(words & other_words) >= min_overlap
        ]
        rows.append(
            dict(
                template=template_id,
                label=label,
                wanted=sorted_words,
                needed=min_overlap,
                included_in=included_in,
            )
        )
    # A literal keeps the table in the JVM; createDataFrame would start Python workers to read it.
    schema = "array<struct<template int, label string, wanted array<string>, needed int, included_in array<int>>>"
    table = spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), schema))
    )
    return table.selectExpr(
        "*", "posexplode(slice(wanted, 1, size(wanted) - needed + 1)) AS (place, word)"
    )


def _find_containing_blocks(
    blocks: DataFrame, catalog: LicenseCatalog, ranks: Mapping[str, int]
) -> DataFrame:
    """Return one row per (block, template) pair that meets the containment threshold."""
    prefixes = F.broadcast(
        _build_template_prefixes(blocks.sparkSession, catalog, ranks)
    )
    rank_map = f"map({listed(f'{string_literal(word)}, {rank}' for word, rank in ranks.items())})"
    min_overlap = min(catalog.needed(words) for _, words in catalog.word_sets())
    return (
        blocks.filter(f"size(words) >= {min_overlap}")
        .selectExpr("*", "explode(words) AS word")
        .join(prefixes, "word")
        .filter("size(words) >= needed")
        # Deduplicate pairs by keeping only the row for the rarest shared word, so no earlier position overlaps.
        .filter("NOT arrays_overlap(slice(wanted, 1, place), words)")
        .selectExpr(
            "*",
            f"size(filter(words, w -> {rank_map}[w] < {rank_map}[word])) AS block_place",
        )
        .filter("least(size(words) - block_place, size(wanted) - place) >= needed")
        .selectExpr("*", "size(array_intersect(wanted, words)) AS shared")
        .filter("shared >= needed")
        .selectExpr(
            "row_id",
            "block",
            "template",
            "label",
            "shared / size(wanted) AS containment",
            "included_in",
        )
    )

"""Group near-duplicate documents with an exact Jaccard self-join on word shingles.

Implements "An Efficient Partition Based Method for Exact Set Similarity Joins" (Deng et al., 2015); see
``pigeonhole`` for terminology. An *entry* is a distinct shingle set in one of its size bands.

1. Count each entry's segment subsets across the corpus. An entry with more unique subsets than its ``reach`` has a
   zero-cost allocation that yields no candidates, so it is pruned. This eliminates most documents.
2. Build an inverted index of the remaining entries on their subsets and those subsets' one-deletion neighbourhoods.
3. For each entry, choose the allocation with the shortest posting lists, which avoids passages common to many entries.
4. Compare entries with the members of their posting lists in tiles, counting intersections on the actual words.

Document pairs are never materialized, and exact duplicates of a text cost the same as a single copy.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from vitalspark.functions.sql import to_columns
from vitalspark.llm.arrays import lengths_to_offsets
from vitalspark.llm.pigeonhole import SizeBands
from vitalspark.llm.shingles import (
    hashed_shingles,
    intersection_sizes,
    numbered_shingles,
)
from vitalspark.llm.staging import broadcast_if_small, stage, exclude_doc_ids
from vitalspark.llm.tiles import Cells, assign_components
from vitalspark.llm.words import sanitize_text_sql, iter_text_chunks

_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for the Jaccard self-join.

    Documents are linked if their shingles of ``shingle_words`` words have a Jaccard similarity of at least ``percent``
    percent. Each side of a tile holds about ``tile_rows`` documents or ``tile_bytes`` of text, whichever is smaller.
    """

    shingle_words: int = 5
    percent: int = 80
    tile_rows: int = 800
    tile_bytes: int = 2 << 20

    def __post_init__(self):
        if self.shingle_words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and percent must be from 50 to 100"
            )


def group_similar_documents(
    documents: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    *,
    count_links: bool = True,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Takes ``doc_id`` and ``text``, and returns ``doc_id``, ``n_shingles``, ``n_links`` and ``component_id`` per row.

    ``component_id`` is the smallest id in the component. A row has no links if its id or text is null, or if the text
    has no words. Repeated rows are treated as exact duplicates, and extra columns are ignored.

    If ``count_links`` is false, ``n_links`` is omitted. The components are the same, but near-duplicates in a large
    cluster are no longer compared with each other once they are known to be connected.
    """
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"{sanitize_text_sql('text')} AS text",
        "xxhash64(text) AS version",
    )
    base_schema = "doc_id bigint, version bigint, fingerprint binary, size bigint, band bigint, home boolean"
    sketches = texts.mapInArrow(
        partial(_sketch_batches, settings=settings),
        f"{base_schema}, reach bigint, spare bigint, subsets array<bigint>",
    )
    sketches = stage(
        sketches.selectExpr("*", "xxhash64(fingerprint, band) AS entry"),
        "jaccard-sketches",
    )
    entries = _find_candidate_entries(sketches, texts)
    postings = _find_shared_postings(entries, settings)
    members = _build_cell_members(_allocate_lookups(postings), postings, entries)
    cells = Cells(
        members,
        ["cell"],
        f"greatest(1 / {settings.tile_rows}, least(1, bytes / {settings.tile_bytes}))",
    )
    find_pairs = partial(_find_similar_pairs, shingle_words=settings.shingle_words)
    within_distance, within_half_distance = (
        partial(find_pairs, percent=threshold)
        for threshold in (settings.percent, (100 + settings.percent) / 2)
    )
    cliques = (
        cells.find_cliques(within_half_distance)
        if count_links
        else cells.find_clusters(within_distance)
    )
    links = cells.verify(within_distance, ["size", "fingerprint"], cliques)
    doc_fingerprints = sketches.filter("home").selectExpr(
        "doc_id", "size AS n_shingles", "fingerprint"
    )
    groups = assign_components(doc_fingerprints, "doc_id", links, cliques)
    return groups if count_links else groups.drop("n_links")


def drop_similar_documents(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each component and preserving all columns.

    Rows with the same id are treated as one document and are kept or dropped together. Texts with no words and rows
    with a null id are always kept.
    """
    groups = group_similar_documents(documents, settings, count_links=False)
    return exclude_doc_ids(documents, groups.filter("component_id < doc_id"))


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], settings: JaccardSettings
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document and size band it probes, with the signatures of its segment subsets."""
    bands = SizeBands(settings.percent)
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        sets = hashed_shingles(chunk["text"], settings.shingle_words)
        digests = [
            xxh3_128_digest(sets.tokens[start:end])
            for start, end in pairwise(sets.bounds.tolist())
        ]
        is_excluded = (sets.sizes == 0) | chunk["doc_id"].is_null().to_numpy(
            zero_copy_only=False
        )
        rows, band_ids = bands.visits(sets.sizes)
        sizes, (subsets, _) = sets.sizes[rows], bands.subsets(sets.take(rows), band_ids)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(rows),
                "version": chunk["version"].take(rows),
                "fingerprint": pa.array(digests, pa.binary(), mask=is_excluded).take(
                    rows
                ),
                "size": sizes,
                "band": band_ids,
                "home": band_ids == bands.home(sizes),
                "reach": bands.reach(sizes, band_ids),
                "spare": bands.spare(sizes, band_ids),
                "subsets": pa.ListArray.from_arrays(
                    lengths_to_offsets(bands.segments[band_ids]),
                    subsets.values.view(np.int64),
                ),
            }
        )


def _find_candidate_entries(sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the entries that may be similar to another set, each with the text of its lowest-id document."""
    eligible_sketches = sketches.filter("fingerprint IS NOT NULL AND reach > 0")
    unique_subset_counts = (
        eligible_sketches.selectExpr("entry", "explode(subsets) AS signature")
        .groupBy("signature")
        .agg(*to_columns("min(entry) AS entry", "max(entry) AS last_entry"))
        .filter("entry = last_entry")
        .groupBy("entry")
        .count()
    )
    candidates = (
        eligible_sketches.groupBy(
            "entry", "fingerprint", "size", "band", "home", "reach", "spare"
        )
        .agg(
            *to_columns(
                "min(doc_id) AS doc_id",
                "min_by(version, doc_id) AS version",
                "count(*) AS copies",
            )
        )
        .join(unique_subset_counts, "entry", "left")
        .filter("coalesce(count, 0) <= reach")
        .drop("count", "reach")
    )
    entries = texts.join(
        broadcast_if_small(stage(candidates, "jaccard-unsettled")),
        ["doc_id", "version"],
    )
    entries = entries.selectExpr(
        "* EXCEPT (doc_id, version)",
        "doc_id AS first_id",
        "octet_length(text) AS bytes",
    )
    return stage(entries.dropDuplicates(["entry"]), "jaccard-entries")


def _build_postings(
    batches: Iterator[pa.RecordBatch], settings: JaccardSettings
) -> Iterator[pa.RecordBatch]:
    """Yield one posting per entry and signature, for both whole subsets and their one-deletion variants."""
    bands = SizeBands(settings.percent)
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        sets = hashed_shingles(chunk["text"], settings.shingle_words)
        for is_whole, signatures in zip(
            (True, False),
            bands.neighbourhoods(sets, chunk["band"].to_numpy()),
            strict=True,
        ):
            yield pa.record_batch(
                {
                    **{
                        name: chunk[name].take(signatures.owners)
                        for name in ("entry", "home", "spare")
                    },
                    "signature": signatures.values.view(np.int64),
                    "segment": signatures.segments,
                    "whole": np.full(len(signatures.values), is_whole),
                }
            )


def _find_shared_postings(entries: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return the postings that can match another entry, with the lengths of their signature's two posting lists.

    Entries are indexed only in their home band. ``wholes`` counts postings of whole subsets, and ``deletions`` counts
    postings of one-deletion variants.
    """
    postings = entries.select("entry", "home", "spare", "band", "text").mapInArrow(
        partial(_build_postings, settings=settings),
        "entry bigint, home boolean, spare bigint, signature bigint, segment bigint, whole boolean",
    )
    count_exprs = (
        "count_if(home AND whole) AS wholes",
        "count_if(home AND NOT whole) AS deletions",
    )
    list_stats = (
        postings.groupBy("signature")
        .agg(
            *to_columns(
                *count_exprs,
                "min(entry) AS first_entry",
                "count(*) AS holders",
                "bool_or(whole) AS any_whole",
            )
        )
        .filter("holders > 1 AND any_whole AND wholes + deletions > 0")
        .drop("holders", "any_whole")
    )
    # Staging the aggregate makes both join sides plain shuffles, so AQE can split partitions skewed by hot signatures.
    return stage(
        postings.join(stage(list_stats, "jaccard-lists"), "signature"),
        "jaccard-postings",
    )


def _allocate_lookups(postings: DataFrame) -> DataFrame:
    """Choose the posting lists that each entry must probe, and assign the entry to a cell.

    Each segment has two lookup *units*. The first probes the whole-subset list with the entry's subset. The second
    probes the deletion list with that subset, and the whole-subset lists with its one-deletion variants. An entry skips
    its ``spare`` most expensive units; units with no row here have zero cost. The second unit requires the first, so
    when it is the cheaper one, both are ranked by their mean cost. The cell id is the smallest entry id on the probed
    lists, so entries that probe the same lists tend to share a cell.
    """
    lookups = postings.selectExpr(
        "*",
        "stack(2, 1, signature, IF(whole, nullif(wholes - int(home), 0), NULL),"
        " 2, IF(whole, ~signature, signature), IF(whole, deletions, wholes)) AS (unit, list, cost)",
    )
    first_cost, second_cost = (
        f"sum(IF(unit = {unit}, cost, 0)) OVER (PARTITION BY entry, segment)"
        for unit in (1, 2)
    )
    mean_cost = f"({first_cost} + {second_cost}) / 2"
    cost_desc_window = "PARTITION BY entry ORDER BY price DESC, segment, unit DESC"
    return stage(
        lookups.filter("cost IS NOT NULL")
        .select("entry", "spare", "segment", "unit", "list", "cost", "first_entry")
        .repartition("entry")
        .selectExpr(
            "*",
            f"IF(unit = 1, least({first_cost}, {mean_cost}), greatest({second_cost}, {mean_cost})) AS price",
        )
        .selectExpr("*", f"dense_rank() OVER ({cost_desc_window}) AS place")
        .filter("place > spare AND cost > 0")
        .selectExpr(
            "entry", "list", "min(first_entry) OVER (PARTITION BY entry) AS cell"
        ),
        "jaccard-lookups",
    )


def _build_cell_members(
    lookups: DataFrame, postings: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return each cell's probing entries and the entries on the lists they probe, reading each list once per cell."""
    index = postings.filter("home").selectExpr(
        "IF(whole, signature, ~signature) AS list", "entry"
    )
    indexed_entries = lookups.select("cell", "list").distinct().join(index, "list")
    return stage(
        lookups.selectExpr("cell", "entry", "true AS asking")
        .union(indexed_entries.selectExpr("cell", "entry", "false AS asking"))
        .groupBy("cell", "entry")
        .agg(*to_columns("bool_or(asking) AS asks", "bool_or(NOT asking) AS listed"))
        .join(entries.drop("band", "home", "spare"), "entry"),
        "jaccard-members",
    )


def _find_similar_pairs(
    tile: pa.Table,
    probes: np.ndarray,
    listed: np.ndarray,
    shingle_words: int,
    percent: float,
) -> np.ndarray:
    sets = numbered_shingles(tile["text"].combine_chunks(), shingle_words)
    intersections = intersection_sizes(sets, probes, listed)
    return 100 * intersections >= percent * (
        sets.sizes[probes, None] + sets.sizes[listed] - intersections
    )

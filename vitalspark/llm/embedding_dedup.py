"""Find near-duplicate embeddings with Euclidean p-stable LSH (Datar et al., 2004) and exact cosine verification.

For unit vectors, high cosine similarity is equivalent to small Euclidean distance. Each hash table assigns a vector
to a bucket using several quantised Gaussian projections, ``floor((a . v + b) / width)``, so nearby vectors are likely
to collide. The number of tables is chosen so that a pair at the similarity threshold collides in at least one table
with probability no less than the target recall.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.sql import to_columns
from vitalspark.llm.arrays import chain, split_by_weight, splitmix64
from vitalspark.llm.staging import stage
from vitalspark.llm.tiles import Cells, assign_components

# Fixed-point scale for projections. Integer-valued operands make them exact, and so deterministic across tasks.
_SCALE = 1 << 20

_MAX_PROJECTIONS_PER_BATCH = 1 << 21
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class EmbeddingSettings:
    """Settings for LSH-based embedding deduplication.

    ``recall`` is the probability of finding a pair at exactly ``min_cosine``; it is higher for more similar pairs.

    The number of projections per table is chosen so that a vector shares its bucket with about ``bucket_rows``
    unrelated vectors. Each shuffle covers ``tables_per_pass`` tables, and each tile compares about ``tile_rows`` by
    ``tile_rows`` vectors.
    """

    min_cosine: float = 0.93
    recall: float = 0.995
    bucket_rows: int = 300
    tables_per_pass: int = 4
    tile_rows: int = 1_000
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1):
            raise ValueError("min_cosine and recall must lie between 0 and 1")


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points ``distance`` apart collide in a single quantised projection."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) + math.sqrt(2 / math.pi) / ratio * math.expm1(
        -(ratio**2) / 2
    )


@dataclass(frozen=True)
class StableHasher:
    """A seeded p-stable LSH family of ``tables`` hash functions with ``projections`` each, for any dimensionality."""

    tables: int
    projections: int
    width: float
    seed: int

    @classmethod
    def for_rows(cls, num_rows: int, settings: EmbeddingSettings) -> "StableHasher":
        """Create a hasher that satisfies ``settings`` for up to ``num_rows`` mutually comparable vectors."""
        radius = math.sqrt(2 - 2 * settings.min_cosine)
        width = 4 * radius
        log_reduction = -math.log(collision_probability(math.sqrt(2), width))
        projections = max(
            2,
            math.ceil(
                math.log(max(num_rows, 1) / settings.bucket_rows) / log_reduction
            ),
        )
        tables = math.ceil(
            math.log1p(-settings.recall)
            / math.log1p(-collision_probability(radius, width) ** projections)
        )
        return cls(tables, projections, width, settings.seed)

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's bucket id in the given hash table."""
        rng = np.random.default_rng([self.seed, table])
        directions = np.rint(
            rng.standard_normal((vectors.shape[1], self.projections)) * _SCALE
        )
        unit_vectors = np.rint(
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True) * _SCALE
        )
        bins = np.floor(
            unit_vectors @ directions / (self.width * _SCALE**2)
            + rng.random(self.projections)
        )
        return reduce(chain, splitmix64(bins.T.astype(np.int64))).view(np.int64)


def group_embeddings(
    embeddings: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Takes ``vec_id``, ``embedding`` and ``label``, and returns ``vec_id``, ``n_links`` and ``component_id`` per row.

    Vectors with the same label and dimensionality are linked if they share a bucket and their double-precision cosine
    similarity is at least ``min_cosine``. Identical vectors are always linked. ``component_id`` is the smallest id in
    the component. A row has no links if its id, label or vector is null, or if the vector is empty, all zeros, or
    contains a null, NaN or infinity. Repeated rows are treated as exact duplicates, and extra columns are ignored.
    """
    is_valid = (
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    hash_sql = " || ".join(
        f"lpad(hex(xxhash64({salt}, label, embedding)), 16, '0')" for salt in (1, 2)
    )
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        "label",
        "embedding",
        f"IF({is_valid}, unhex({hash_sql}), NULL) AS fingerprint",
    )
    distinct_vectors = stage(
        vectors.filter(is_valid)
        .groupBy("fingerprint", "label", "embedding")
        .agg(
            *to_columns(
                "min(vec_id) AS first_id",
                "count(*) AS copies",
                "size(embedding) AS dimensions",
            )
        ),
        "vector-classes",
    )
    (max_group_size,) = (
        distinct_vectors.groupBy("label", "dimensions")
        .count()
        .agg(F.max("count"))
        .first()
    )
    hasher = StableHasher.for_rows(max_group_size or 0, settings)
    tables = range(hasher.tables)
    step = settings.tables_per_pass
    find_pairs = partial(_find_similar_pairs, hasher=hasher)
    half_angle_cosine = math.sqrt((1 + settings.min_cosine) / 2) + _ROUNDING_TOLERANCE
    cliques = _assign_lsh_buckets(
        distinct_vectors, hasher, tables[:1], settings
    ).find_cliques(partial(find_pairs, min_cosine=half_angle_cosine))
    passes = (
        _assign_lsh_buckets(
            distinct_vectors, hasher, tables[start : start + step], settings
        )
        for start in tables[::step]
    )
    links = (
        cells.verify(
            partial(find_pairs, min_cosine=settings.min_cosine),
            ["fingerprint"],
            cliques,
        )
        for cells in passes
    )
    return assign_components(
        vectors.select("vec_id", "fingerprint"),
        "vec_id",
        reduce(DataFrame.union, links),
        cliques,
    )


def _assign_lsh_buckets(
    distinct_vectors: DataFrame,
    hasher: StableHasher,
    tables: range,
    settings: EmbeddingSettings,
) -> Cells:
    @F.arrow_udf("array<bigint>")
    def compute_buckets(embeddings: pa.Array) -> pa.Array:
        lengths = embeddings.value_lengths().to_numpy()
        buckets = np.zeros((len(lengths), len(tables)), np.int64)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            for start, end in split_by_weight(
                lengths[rows], _MAX_PROJECTIONS_PER_BATCH
            ):
                vectors = _to_scaled_matrix(embeddings.take(rows[start:end]))
                buckets[rows[start:end]] = np.column_stack(
                    [hasher.buckets(vectors, table) for table in tables]
                )
        return pa.ListArray.from_arrays(
            np.arange(len(lengths) + 1) * len(tables), buckets.ravel()
        )

    members = distinct_vectors.select(
        "*", F.posexplode_outer(compute_buckets("embedding"))
    ).selectExpr(
        "* EXCEPT (pos, col)",
        f"pos + {tables.start} AS table",
        "col AS bucket",
        "true AS asks",
        "true AS listed",
    )
    return Cells(
        members, ["bucket", "table", "label", "dimensions"], f"1 / {settings.tile_rows}"
    )


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, each scaled by a power of two so that squaring cannot overflow."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _find_similar_pairs(
    tile: pa.Table,
    probes: np.ndarray,
    listed: np.ndarray,
    hasher: StableHasher,
    min_cosine: float,
) -> np.ndarray:
    """Return a mask of pairs that meet ``min_cosine`` and collided in no earlier table, so each is counted once."""
    vectors = _to_scaled_matrix(tile["embedding"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)
    is_match = (
        vectors[probes] @ vectors[listed].T / np.outer(norms[probes], norms[listed])
        >= min_cosine
    )
    is_match &= probes[:, None] != listed
    for earlier_table in range(tile["table"][0].as_py()):
        if not is_match.any():
            break
        buckets = hasher.buckets(vectors, earlier_table)
        is_match &= buckets[probes, None] != buckets[listed]
    return is_match

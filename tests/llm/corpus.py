"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Hashable, Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.helpers import make_df

# Input column names that could collide with an operator's internal columns.
CONFLICTING_COLUMNS = (
    "score",
    "words",
    "size",
    "entry",
    "row_id",
    "found",
    "fingerprint",
    "count",
    "length",
    "secrets",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "a\x00b",
    "😀 naïve İK 日本語",
    "x" * 70_000,
    "same text twice",
    "same text twice",
]


def table(spark: SparkSession, ddl: str, records: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    return make_df(
        spark,
        schema,
        (dict(zip(schema.names, record, strict=True)) for record in records),
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` to ``df`` to check that operators handle column name collisions."""
    return df.selectExpr("*", *(f"'other' AS {name}" for name in CONFLICTING_COLUMNS))


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with conflicting columns. IDs start at 0 unless ``ids`` is given."""
    records = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return with_conflicting_columns(table(spark, "doc_id bigint, text string", records))


def prose(rng: Random, num_words: int) -> list[str]:
    """Generate random synthetic words mixed with common stop words."""
    syllables = "ka lo mi nu re sa ti vo we zy é ßa".split()
    return [
        (
            rng.choice(("the", "of", "and", "to", "in"))
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        )
        for _ in range(num_words)
    ]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = prose(rng, rng.randint(len(words) == 1, 2))
    return words


def brute_force_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}

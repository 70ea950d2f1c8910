"""End-to-end tests for the corpus pipeline, with cases injected for each stage. The secret is fake."""

import zlib
from random import Random

import pytest

import corpus_pipeline
from tests.helpers import rows
from tests.llm.corpus import make_documents, apply_random_edits, prose, table
from vitalspark.llm.staging import stage

SECRET = "9f3c1be07a5d48c2e6b1f0a7d39c54e8"


def write_corpus(
    spark,
    corpus_dir,
    texts: list[str | None],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> str:
    docs_df = make_documents(spark, texts).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    table(spark, "item_id bigint, text string", benchmark_items).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_or_redacts_only_its_target_documents(spark, tmp_path):
    rng = Random(11)
    clean = [prose(rng, 200) for _ in range(100)]
    benchmark_item = prose(rng, 30)
    injected = [
        clean[0],
        apply_random_edits(rng, clean[1], 2),
        prose(rng, 90) + benchmark_item,
        [*prose(rng, 90), f"token={SECRET}"],
    ]
    texts = [
        *map(" ".join, clean + injected),
        *(" | ".join(prose(rng, 80)) for _ in range(20)),
    ]
    # Held-out documents are deliberately mislabeled; this must not affect the result.
    labels = [
        (n, int((n < 104) != (zlib.crc32(str(n).encode()) % 4 == 2)))
        for n in range(len(texts))
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, texts, labels, [(1, " ".join(benchmark_item))]
    )
    docs_df = source_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected = {row["doc_id"]: row for row in rows(source_df)}
    for (name, stage_fn), dropped_ids in zip(
        corpus_pipeline.STAGES, (range(104, 124), (100, 101), (102,), ())
    ):
        docs_df = stage(stage_fn(spark, docs_df, corpus_dir), name)
        expected = {
            doc_id: row for doc_id, row in expected.items() if doc_id not in dropped_ids
        }
        if name == "secret_scans":
            redacted = texts[103].replace(SECRET, "[SECRET]")
            expected[103] |= {"text": redacted, "n_chars": len(redacted)}
        assert docs_df.dtypes == source_df.dtypes
        assert rows(docs_df, "doc_id") == [
            expected[doc_id] for doc_id in sorted(expected)
        ]
    assert {
        piece["doc_id"]
        for piece in rows(corpus_pipeline.pack(spark, docs_df, corpus_dir))
    } == set(expected)


@pytest.mark.parametrize(
    "texts", [[], [None, "", None, " "]], ids=["no-rows", "no-words"]
)
def test_corpus_without_text(spark, tmp_path, texts):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, texts, [], [])
    ).count() == len(texts)

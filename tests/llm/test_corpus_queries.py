"""Test the output schemas and derived columns of the built-in corpus queries on the shared tables."""

import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows, rows
from tests.llm.test_license_scan import brute_force_scan
from tests.llm.test_secret_scan import expected_secrets
from vitalspark.llm import queries, statements
from vitalspark.llm.license_scan import LicenseCatalog

EXPECTED_COLUMNS = {
    queries.jaccard_groups: "doc_id n_shingles n_links component_id",
    queries.embedding_groups: "vec_id n_links component_id kept:boolean",
    queries.benchmark_leaks: "doc_id item_id score:double first_word question_overlap:double answer_overlap:double",
    queries.secret_report: "doc_id n_assign n_access n_hex base_sha256:string spans:string",
    queries.quality_scores: "doc_id held_out:boolean score:double predicted:int",
    queries.packed_documents: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    queries.archived_pages: "page_id payload_bytes payload_digest:string record_type:string refers_to",
    queries.license_report: "doc_id n_words n_base first_word last_word base_labels:string labels:string score:double",
    queries.token_counts: "doc_id n_words n_tokens n_unknown",
}


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def results(spark, data_dir) -> dict:
    def run_query(query):
        result_df = query(spark, data_dir)
        assert (
            " ".join(map(":".join, result_df.dtypes)).replace(":bigint", "")
            == EXPECTED_COLUMNS[query]
        )
        return rows(result_df, result_df.columns[0])

    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(run_query, query) for query in EXPECTED_COLUMNS}


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        sorted(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))
    )


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    return read_column_by_id(data_dir, "documents", "text")


@pytest.mark.parametrize("query", EXPECTED_COLUMNS)
def test_query_returns_rows_with_expected_schema(results, query):
    assert results[query].result()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.archived_pages, statements.ARCHIVED_PAGES_SQL),
        (queries.jaccard_groups, statements.JACCARD_GROUPS_SQL),
    ],
    ids=["archived_pages", "jaccard_groups"],
)
def test_query_matches_duckdb_sql(results, data_dir, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        relation = connection.sql(statement)
        expected = [
            dict(zip(relation.columns, row, strict=True)) for row in relation.fetchall()
        ]
    assert_same_rows(results[query].result(), expected)


def test_benchmark_leaks_equal_substring_matches(results, data_dir, texts):
    items = {
        item_id: text.casefold()
        for item_id, text in read_column_by_id(data_dir, "benchmark", "text").items()
    }
    docs = {doc_id: text.casefold() for doc_id, text in texts.items()}
    expected = {
        (doc_id, item_id)
        for doc_id, text in docs.items()
        for item_id, item in items.items()
        if item in text
    }
    assert {
        (row["doc_id"], row["item_id"])
        for row in results[queries.benchmark_leaks].result()
    } == expected


def test_secret_report_digests_match_reference(results, texts):
    for row, text in zip(
        results[queries.secret_report].result(), texts.values(), strict=True
    ):
        secrets = expected_secrets(text, whole_matches=True)
        base_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in secrets
            if "entropy" not in kind
        ]
        assert row["base_sha256"] == sha256(",".join(base_spans).encode()).hexdigest()
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(base_spans)
        assert set(base_spans) <= set(row["spans"].split(","))


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    # These are fake credentials, used only for this test.
    expected = {
        "😀 PassWord = 'hunter2'": "assign:2:21",
        "password=short token=sixsix": "assign:15:27",
        f"token={'ab' * 12} AKIA{'Z' * 16}": "assign:0:30,hex:6:30,access:31:51",
        None: "",
    }
    pq.write_table(
        pa.table({"doc_id": range(len(expected)), "text": list(expected)}),
        tmp_path / "documents.parquet",
    )
    for row, spans in zip(
        rows(queries.secret_report(spark, str(tmp_path)), "doc_id"),
        expected.values(),
        strict=True,
    ):
        assert (row["spans"], row["base_sha256"]) == (
            spans,
            sha256(spans.encode()).hexdigest(),
        )
        assert all(
            row[f"n_{kind}"] == spans.count(kind)
            for kind in ("assign", "access", "hex")
        )


def test_quality_classifier_recall_on_held_out_split(results, data_dir):
    labels = read_column_by_id(data_dir, "labels", "quality")
    scored = results[queries.quality_scores].result()
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in scored
    )
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in scored
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) >= 0.97 * len(predictions) > 0


def test_packed_chunk_checksums_and_padding(results, texts):
    encodings = Tokenizer.from_file(queries.resolve_tokenizer_path()).encode_batch(
        list(texts.values())
    )
    ids = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(texts, encodings, strict=True)
    }
    chunks = results[queries.packed_documents].result()
    assert all(
        row["ids_crc32"]
        == zlib.crc32(ids[row["doc_id"]][row["start"] :][: row["length"]])
        for row in chunks
    )
    total_tokens = sum(row["length"] for row in chunks)
    assert (
        total_tokens
        == sum(map(len, ids.values()))
        > 0.98 * 1024 * len({row["sequence_id"] for row in chunks})
    )


def test_license_report_matches_brute_force(results, texts):
    catalog = LicenseCatalog(templates={"none": ["unmatched"]})
    for row, text in zip(
        results[queries.license_report].result(), texts.values(), strict=True
    ):
        n_words, mentions, _ = brute_force_scan(text, catalog)
        positions = [position for position, _ in mentions]
        labels = {label for _, label in mentions}
        assert (row["n_words"], row["n_base"], row["base_labels"]) == (
            n_words,
            len(positions),
            ",".join(sorted(labels)),
        )
        assert (row["first_word"], row["last_word"]) == (
            min(positions, default=None),
            max(positions, default=None),
        )
        assert labels <= set(row["labels"].split(","))

"""Tests for table sinks and the record store."""

import json
import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import (
    utc_datetime,
    exact_json,
    make_df,
    get_physical_plan,
    rows,
    values,
)
from vitalspark import filesystem
from vitalspark.operators.merge import build_record_envelopes, upsert_records
from vitalspark.operators.snapshots import explode_snapshots
from vitalspark.plans.ingest import ingest_snapshots
from vitalspark.schemas import (
    BIGINT,
    BOOLEAN,
    ENVELOPE,
    RECORD_SCHEMAS,
    SNAPSHOT_FILES,
    STRING,
    struct,
)
from vitalspark.sinks.buckets import BucketedTable, KeyedTable
from vitalspark.sinks.store import (
    RecordStore,
    register_latest_views,
    register_typed_views,
)
from vitalspark.sinks.table import POINTER_FILE, Table

EARLY = utc_datetime("2026-01-01T12:00")
LATE = utc_datetime("2026-01-02T12:00")


def test_append_adds_rows_and_replace_retains_old_commits(spark, tmp_path):
    table = Table(spark, str(tmp_path), struct(id=BIGINT))
    assert values(table.read(), "id") == []
    table.append(spark.range(2))
    assert values(table.append(spark.range(2, 3)), "id") == [2]
    table.replace(table.read().filter("id > 0"))
    assert values(table.read(), "id") == [1, 2]
    assert (len(table.superseded_folders()), len(list(tmp_path.rglob("commit=*")))) == (
        2,
        3,
    )


def test_labelled_write_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(1), "load-1")
    assert (
        values(table.append(spark.range(5), "load-1"), "id")
        == values(table.read(), "id")
        == [0]
    )
    with pytest.raises(ValueError):
        table.append(spark.range(1), "../elsewhere")


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8).selectExpr("IF(id = 7, raise_error('stop'), id) AS id"),
            "second",
        )
    assert values(table.read(), "id") == [0, 1]
    table.replace(spark.range(1), "second")
    assert values(table.read(), "id") == [0]


def test_table_opens_without_listing_commits_and_recovers_from_truncated_pointer(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.delattr(filesystem, "glob")
        for i in range(3):
            table.append(spark.range(i, i + 1))
        assert values(table.read(), "id") == [0, 1, 2]
    filesystem.write_text(spark, f"{tmp_path}/{POINTER_FILE}", '{"commit": 3, "la')
    assert values(table.read(), "id") == [0, 1]
    table.append(spark.range(5, 6))
    assert values(table.read(), "id") == [0, 1, 5]


def test_appends_are_compacted_once_and_stay_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path), merge_after=2)
    for i in (0, 1, 2, 3, 4, 0):
        table.append(spark.range(i, i + 1), f"load-{i}")
    assert (values(table.read(), "id"), len(table.folders())) == ([0, 1, 2, 3, 4], 3)


def test_retried_upsert_keeps_superseded_rows_in_history(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        struct(user_id=BIGINT, text=STRING),
        ["user_id"],
        compact_after=1,
    )
    for label in ("old", "new", "new"):
        table.upsert(spark.sql(f"SELECT 1 AS user_id, '{label}' AS text"), label)
    assert values(table.history(), "text") == ["new", "old"]


def test_compacts_only_buckets_over_threshold(spark, tmp_path):
    table = BucketedTable(
        spark, str(tmp_path), struct(user_id=BIGINT), buckets=4, compact_after=2
    )
    table.append(spark.range(40).toDF("user_id"))
    initial_dirs = set(table.folders())
    for _ in range(3):
        table.append(spark.sql("SELECT 7 AS user_id"))
    assert (len(initial_dirs & set(table.folders())), len(table.folders())) == (3, 5)
    assert values(table.read(), "user_id") == sorted([*range(40), 7, 7, 7])
    assert BucketedTable(spark, str(tmp_path), buckets=99).bucket_count() == 4


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    schema = struct(key=BIGINT, text=STRING)
    table = KeyedTable(
        spark,
        str(tmp_path),
        schema,
        ["key"],
        bucket_by="key",
        buckets=1,
        compact_after=2,
    )
    for changes in (
        {1: "a", 2: "b", 3: "c"},
        {1: "changed"},
        {2: None, 3: None},
        {3: "back"},
    ):
        change_rows = [
            {"key": key, "text": text, "removed": text is None}
            for key, text in changes.items()
        ]
        table.upsert(make_df(spark, struct(schema, removed=BOOLEAN), change_rows))
    assert values(table.read(), "key", "text") == [(1, "changed"), (3, "back")]
    assert values(table.read(matching=spark.sql("SELECT 3L AS key")), "text") == [
        "back"
    ]
    assert len(table.folders()) == 2


def make_envelopes(spark, payload_id, versions):
    common_fields = {
        "user_id": 1,
        "endpoint": "workout",
        "ingested_at": EARLY,
        "payload_json": json.dumps({"id": payload_id}),
    }
    records = [
        dict(common_fields, record_id=key, updated_at=version, pos=n)
        for n, (key, version) in enumerate(versions)
    ]
    return make_df(spark, ENVELOPE, records)


def test_upsert_applies_updates_ignores_stale_versions_and_is_idempotent(
    spark, tmp_path
):
    # Record ID -> (stored version, incoming version, expected version, expected payload).
    cases = {
        "newer": (EARLY, LATE, LATE, "incoming"),
        "older": (LATE, EARLY, LATE, "stored"),
        "same": (EARLY, EARLY, EARLY, "incoming"),
        "undated": (EARLY, None, EARLY, "incoming"),
        "was undated": (None, EARLY, EARLY, "incoming"),
    }
    stored_df = make_envelopes(
        spark,
        "stored",
        [("alone", None), *((key, case[0]) for key, case in cases.items())],
    )
    incoming_versions = [
        ("new", LATE),
        ("new", None),
        *((key, case[1]) for key, case in cases.items()),
    ]
    batch_df = make_envelopes(spark, "incoming", incoming_versions)
    expected = {
        "alone": (None, "stored"),
        "new": (LATE, "incoming"),
        **{key: case[2:] for key, case in cases.items()},
    }

    store = RecordStore(spark, str(tmp_path), stored_df)
    for expected_inserted, expected_written in ((1, 7), (0, 5)):
        result = store.upsert(batch_df)
        assert (result.inserted, result.rows.count()) == (
            expected_inserted,
            expected_written,
        )
        current_rows = values(store.read(), "record_id", "updated_at", "payload_json")
        assert {
            key: (version, json.loads(payload)["id"])
            for key, version, payload in current_rows
        } == expected


def test_small_batch_prunes_to_one_bucket_and_skips_payload_column(spark, tmp_path):
    batch_df = make_envelopes(spark, "incoming", [("a", LATE)])
    store = RecordStore(spark, str(tmp_path), buckets=6)
    store.upsert(
        make_envelopes(spark, "stored", [("a", EARLY)]).withColumn(
            "user_id", F.expr("explode(sequence(1, 60))")
        )
    )
    upsert_df = upsert_records(store.versions(batch_df), batch_df)
    plan = get_physical_plan(upsert_df)
    assert re.search(r"PartitionFilters: .*bucket#\d+ = \dof6", plan) and not re.search(
        "ReadSchema.*payload", plan
    )
    assert (len(upsert_df.inputFiles()), len(store.read().inputFiles())) == (1, 6)
    assert values(store.upsert(batch_df).rows, "user_id", "action") == [(1, "updated")]


def test_ingest_preserves_large_ids_numbers_strings_and_positions(spark, workspace):
    record = f'{{"id": {"9" * 39}, "value": 12345678901234567.5, "huge": 1e400, "note": "{"x" * 21_000_000}"}}'
    files_df = make_df(
        spark,
        SNAPSHOT_FILES,
        [{"user_id": 1, "file_name": "sleep_1.json", "body": f"[{record}]"}],
    )
    workspace.landing.land(
        explode_snapshots(files_df).withColumn("pos", F.lit(3_000_000_000))
    )
    [stored_row] = rows(ingest_snapshots(workspace.landing.entries(), workspace).rows)
    assert (stored_row["record_id"], stored_row["pos"]) == ("9" * 39, 3_000_000_000)
    assert exact_json(stored_row["payload_json"]) == exact_json(record)


def test_insert_new_skips_existing_keys(spark, tmp_path):
    store = RecordStore(spark, str(tmp_path))
    assert (
        store.insert_new(make_envelopes(spark, "first", [("a", EARLY)])).inserted == 1
    )
    batch_df = make_envelopes(spark, "second", [("a", LATE), ("b", LATE)])
    assert [store.insert_new(batch_df).inserted for _ in range(2)] == [1, 0]
    assert values(store.read(), "record_id", "updated_at") == [
        ("a", EARLY),
        ("b", LATE),
    ]
    assert {path.name for path in Path(tmp_path).rglob("endpoint=*")} == {
        "endpoint=workout"
    }


def test_registers_views_per_endpoint(spark):
    records_df = make_envelopes(spark, 7, [("a", EARLY)])
    register_latest_views(records_df)
    register_typed_views(records_df)
    assert (
        spark.table("workout_latest").count(),
        spark.table("sleep_latest").count(),
    ) == (1, 0)
    assert values(spark.table("workout_records"), "id", "score") == [("7", None)]
    assert (
        spark.table("sleep_records").schema.fields[3:] == RECORD_SCHEMAS["sleep"].fields
    )


def test_id_and_version_fields_are_configurable(spark):
    body = json.dumps(
        [
            {"id": "ignored", "uuid": 5, "rev.at": "2026-01-01T12:00:00Z"},
            {"id": "no uuid"},
        ]
    )
    files_df = make_df(
        spark, SNAPSHOT_FILES, [{"file_name": "sleep_1.json", "body": body}]
    )
    [row] = rows(
        build_record_envelopes(
            explode_snapshots(files_df), id_field="uuid", version_field="rev.at"
        )
    )
    assert (row["record_id"], row["updated_at"]) == ("5", EARLY)

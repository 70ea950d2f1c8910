"""Tests for jobs that read directories of JSON and CSV files, and for the files they publish."""

import json
import re
from datetime import date
from pathlib import Path

import pytest

from tests import samples
from tests.brute_force import daily as slow_daily
from tests.helpers import (
    assert_same_rows,
    utc_datetime,
    make_df,
    get_physical_plan,
    rows,
    values,
)
from tests.hostile_tables import read_tables
from vitalspark import schemas
from vitalspark.operators.daily import build_daily_table, select_published_columns
from vitalspark.operators.dialects import build_daily_from_snapshots
from vitalspark.operators.landed import get_current_records, union_landed_tables
from vitalspark.operators.runs import get_last_successful_runs
from vitalspark.operators.snapshots import (
    profile_fields,
    get_latest_snapshots,
    explode_snapshots,
)
from vitalspark.plans import ingest
from vitalspark.plans.daily import build_daily, publish_daily, rebuild_range
from vitalspark.plans.sleep import unpivot_sleep_details, write_sleep_details
from vitalspark.plans.weekly import publish_weekly
from vitalspark.plans.workspace import Workspace
from vitalspark.sources.daily_csv import CsvColumns, read_daily_csv
from vitalspark.sources.folders import read_snapshots
from vitalspark.sources.tables import (
    read_daily_history,
    read_record_tables,
    read_records,
    read_table,
)


def write_snapshots(folder: Path) -> Path:
    folder.mkdir(parents=True)
    for endpoint, record in samples.RECORDS.items():
        (folder / f"{endpoint}_2025-11-21.json").write_text(
            json.dumps([record], indent=2), encoding="utf-8"
        )
    return folder


def current_files(table) -> set[Path]:
    """Return a table's current data files by reading its manifest directly, as an external tool would."""
    root = Path(table.path)
    folders = json.loads((root / "_CURRENT.json").read_text())["folders"]
    return {path for folder in folders for path in (root / folder).rglob("part-*")}


def read_current_file_texts(table) -> list[str]:
    return [path.read_bytes().decode() for path in sorted(current_files(table))]


def test_builds_and_publishes_from_raw_snapshots(spark, tmp_path, workspace):
    daily_df = build_daily(
        read_snapshots(spark, str(write_snapshots(tmp_path / "raw")), user_id=9),
        workspace,
    )
    assert values(daily_df, *samples.DAILY_ROW) == [tuple(samples.DAILY_ROW.values())]

    line = "9,2025-11-20,64.000000,51.123457,,,,,,,,6.250000,12.250000,9400.000000,71.000000,168.000000"
    header = ",".join(schemas.PUBLISHED_DAILY.names)
    assert read_current_file_texts(workspace.daily_csv) == [
        f"{header}\n{line},1,40.000000,9.500000,1500.000000\n"
    ]
    assert ",51.1234567," in read_current_file_texts(workspace.daily_full_csv)[0]
    [metrics] = rows(workspace.build_metrics.read())
    assert (
        metrics["mode"],
        metrics["ok"],
        metrics["row_count"],
        len(metrics["outputs"]),
    ) == ("latest", True, 1, 3)

    publish_weekly(daily_df, workspace)
    assert (
        read_current_file_texts(workspace.weekly_csv)[0]
        .splitlines()[1]
        .startswith("9,2025-11-18/2025-11-24,64.000000,51.123457,,")
    )


def test_only_rebuild_reads_older_snapshots_when_latest_is_empty(
    spark, tmp_path, workspace
):
    raw_dir = write_snapshots(tmp_path / "raw")
    (raw_dir / "cycle_2025-11-22.json").write_text("[]")
    snapshots = read_snapshots(spark, str(raw_dir))
    assert values(build_daily(snapshots, workspace), "date") == []
    # The recovery record has no timestamp, so range filters never exclude it; the workout starts after the range ends.
    in_range_df = build_daily(snapshots, workspace, end="2025-11-20T12:00:00Z")
    assert values(in_range_df, "recovery_score", "workout_count") == [(64, 0)]


def test_invalid_user_folders_are_reported_without_affecting_other_users(
    spark, tmp_path, workspace
):
    raw_dir = tmp_path / "raw files"
    for user_id in (1, 2, 3):
        write_snapshots(raw_dir / f"user_id={user_id}")
    # Synthetic, deliberately corrupt files.
    (raw_dir / "user_id=2" / "sleep_1 + 50% (é).json").write_text("")
    (raw_dir / "user_id=3" / "sleep_1 + 50% (é).json").write_text('{"id": 1}')
    (raw_dir / "user_id=4").mkdir()
    (raw_dir / "user_id=4" / "cycle_1.json").write_text("[]")
    snapshots = read_snapshots(spark, str(raw_dir))

    assert values(build_daily(snapshots, workspace, full_rebuild=True), "user_id") == [
        1
    ]
    assert values(workspace.rejected_users.read(), "user_id", "reason") == [
        (2, "invalid snapshot sleep_1 + 50% (é).json: empty file"),
        (3, "invalid snapshot sleep_1 + 50% (é).json: a JSON object, not a list"),
        (4, "no snapshot of recovery, sleep, workout"),
    ]
    assert ingest.ingest_snapshots(snapshots, workspace).inserted == 12
    assert values(workspace.rejected_snapshots.read(), "user_id") == [2, 3]


def test_missing_input_and_invalid_bounds_raise(
    spark, tmp_path, hostile_dir, workspace
):
    with pytest.raises(FileNotFoundError):
        read_snapshots(spark, str(tmp_path / "nowhere"))
    with pytest.raises(FileNotFoundError):
        read_daily_csv(spark, str(tmp_path))
    with pytest.raises(ValueError):
        rebuild_range(read_records(spark, hostile_dir), workspace, start="yesterday")


def test_partial_input_produces_full_schema(spark):
    cycles_df = spark.sql(
        "SELECT 1L AS seq, 1L AS user_id, '2025-12-01T23:00:00-06:00' AS start_at"
    )
    for endpoint, expected_dates in (("cycle", [date(2025, 12, 2)]), ("workout", [])):
        daily_df = build_daily_table(
            get_current_records(union_landed_tables({endpoint: cycles_df}))
        )
        assert daily_df.schema.simpleString() == schemas.FULL_DAILY.simpleString()
        assert values(daily_df, "date") == expected_dates


def test_landed_records_round_trip_without_duplicates(spark, workspace):
    base_record = {"user_id": 1, "snapshot_at": utc_datetime("2025-06-01T08:05:09")}
    records = [
        {
            **base_record,
            "seq": 9,
            "id": "é\n",
            "start_at": " n/a ",
            "score": {"strain": float("nan"), "kilojoule": 5.0},
        },
        {**base_record, "seq": 4},
        {
            **base_record,
            "seq": 12,
            "snapshot_at": utc_datetime("2025-06-01T08:05:09.000001"),
        },
    ]
    for count in (2, 3, 3):
        workspace.landing.land_tables(
            {"cycle": make_df(spark, schemas.INPUT_TABLES["cycles"], records[:count])}
        )
    entries = rows(read_snapshots(spark, workspace.path("raw")), "file_name", "pos")
    assert [(entry["file_name"], entry["pos"]) for entry in entries] == [
        ("cycle_2025-06-01T08-05-09Z_000000.json", 4),
        ("cycle_2025-06-01T08-05-09Z_000000.json", 9),
        ("cycle_2025-06-01T08-05-09Z_000001.json", 12),
    ]
    record = json.loads(entries[1]["record_json"])
    assert (record["id"], record["start"], list(record["score"].values())) == (
        "é\n",
        " n/a ",
        [None, 5, None, None],
    )


def test_compaction_preserves_daily_output(spark, hostile_dir, workspace):
    originals = read_record_tables(spark, hostile_dir)
    compacted = ingest.compact_records(originals, workspace)
    assert (
        compacted["sleep"]
        .select(*originals["sleep"].columns)
        .subtract(originals["sleep"])
        .isEmpty()
    )
    daily_df = select_published_columns(
        build_daily_table(read_records(spark, workspace.path("compacted")))
    )
    assert_same_rows(
        rows(daily_df), slow_daily.daily_from_records(read_tables(hostile_dir))
    )


@pytest.mark.parametrize("per_user", [False, True])
def test_published_csv_is_sorted_overwritten_and_round_trips(
    spark, tmp_path, hostile_dir, per_user
):
    workspace = Workspace(spark, str(tmp_path), csv_per_user=per_user)
    daily_df = read_daily_history(spark, hostile_dir)
    publish_daily(daily_df.filter("user_id < 3"), workspace)
    publish_daily(daily_df.filter("user_id > 1").orderBy("resting_hr"), workspace)

    csv_df = read_daily_csv(
        spark,
        workspace.daily_csv.path,
        CsvColumns(numeric=tuple(daily_df.columns[2:]), zero_filled=()),
    )
    assert_same_rows(rows(csv_df.drop("line_no")), rows(daily_df.filter("user_id > 1")))
    assert rows(csv_df, "user_id", "line_no") == rows(csv_df, "user_id", "date")
    assert {
        text.split("\n")[0].count(",") + 1
        for text in read_current_file_texts(workspace.daily_csv)
    } == {19 if per_user else 20}


def test_republishing_a_user_rewrites_only_their_bucket(spark, hostile_dir, workspace):
    daily_df = read_daily_history(spark, hostile_dir)
    tables = (workspace.daily, workspace.daily_full_csv, workspace.daily_csv)
    publish_daily(daily_df, workspace)
    files_before = list(map(current_files, tables))
    publish_daily(
        daily_df.filter("user_id = 2 AND day(date) = 1"),
        workspace,
        users=spark.sql("SELECT 2L AS user_id"),
    )
    assert [
        len(files - current_files(table))
        for files, table in zip(files_before, tables, strict=True)
    ] == [1, 1, 1]
    assert len(files_before[0]) > 1
    expected = values(
        daily_df.filter("user_id != 2 OR day(date) = 1"), "user_id", "date"
    )
    assert (
        values(read_daily_csv(spark, workspace.daily_csv.path), "user_id", "date")
        == expected
    )


def test_successful_and_failed_builds_are_recorded(
    spark, hostile_dir, workspace, monkeypatch
):
    records_df = read_records(spark, hostile_dir, "cycle").filter("user_id = 2")
    row_count = rebuild_range(records_df, workspace, start="2025-07-01").count()
    monkeypatch.setattr(workspace.daily, "replace_buckets", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        rebuild_range(records_df, workspace)
    assert values(
        workspace.build_metrics.read(), "ok", "rebuild_from", "row_count", "error"
    ) == [
        (False, None, None, "ZeroDivisionError: division by zero"),
        (True, utc_datetime("2025-07-01"), row_count, None),
    ]
    successful_runs_df = get_last_successful_runs(
        workspace.run_events.read(), workspace.fetch_log.read()
    )
    assert values(successful_runs_df, "user_id", "service") == [(2, "build-daily")]


def test_older_snapshots_are_filtered_before_shuffle(spark, hostile_dir):
    plan = get_physical_plan(
        get_latest_snapshots(read_table(spark, hostile_dir, "snapshot_files"))
    )
    assert (
        re.search(r"Exchange \(\d+\)\s+\+- WindowGroupLimit", plan)
        and "Join" not in plan
    )


def test_reading_latest_snapshots_scans_only_their_commits(spark, workspace):
    def land_snapshots(*snapshot_keys: tuple[int, int]) -> None:
        files = [
            {"user_id": user_id, "file_name": f"sleep_{ts}.json", "body": "[{}]"}
            for user_id, ts in snapshot_keys
        ]
        workspace.landing.land(
            explode_snapshots(make_df(spark, schemas.SNAPSHOT_FILES, files))
        )

    def read_latest() -> tuple[list, set[int]]:
        entries_df = read_snapshots(spark, workspace.path("raw"), for_latest=True)
        commit_ids = {
            int(re.search(r"commit=(\d+)", uri)[1])
            for uri in entries_df.inputFiles()
            if uri.endswith(".txt")
        }
        return values(entries_df, "user_id", "file_name"), commit_ids

    land_snapshots((1, 1), (2, 1))
    land_snapshots((1, 5), (2, 2))
    assert read_latest() == ([(1, "sleep_5.json"), (2, "sleep_2.json")], {2})
    land_snapshots((1, 3))
    land_snapshots((2, 4), (1, 5))
    assert (
        read_latest()
        == read_latest()
        == ([(1, "sleep_5.json"), (1, "sleep_5.json"), (2, "sleep_4.json")], {2, 4})
    )


def test_each_rebuild_branch_prunes_partitions_and_columns(spark, hostile_dir):
    build = build_daily_from_snapshots(
        explode_snapshots(read_table(spark, hostile_dir, "snapshot_files"))
    )
    scans = re.findall(
        r"PartitionFilters: (.*)\n(?:.+\n)*?ReadSchema: (.*)",
        get_physical_plan(build.daily),
    )
    actual = {
        (*re.findall("cycle|recovery|sleep|workout", filters), "score_strain" in schema)
        for filters, schema in scans
    }
    assert actual == {("cycle", True), ("recovery", "sleep", False), ("workout", True)}


def test_sleep_keys_pivot_to_columns_preserving_case_and_special_characters(
    spark, workspace
):
    score = {
        "stage_summary": {"rem": 1, "REM": True, "a.b `c`": "text", "": None},
        "sleep_needed": 5,
    }
    records = {**samples.RECORDS, "sleep": {**samples.RECORDS["sleep"], "score": score}}
    files = [
        {"user_id": 1, "file_name": f"{name}_1.json", "body": json.dumps([record])}
        for name, record in records.items()
    ]
    wide_df = write_sleep_details(
        make_df(spark, schemas.SNAPSHOT_FILES, files), workspace
    )
    expected = [
        ("stage_", None),
        ("stage_REM", 1),
        ("stage_a.b `c`", None),
        ("stage_rem", 1),
    ]
    assert wide_df.columns[4:] == [name for name, _ in expected]
    assert (
        values(unpivot_sleep_details(wide_df, workspace), "field", "value") == expected
    )


def test_accepts_huge_field_and_rejects_excessive_nesting(spark, workspace):
    extras = {
        "sleep_huge.json": f'"{{{"x" * 21_000_000}"',
        "sleep_deep.json": "[" * 1_100 + "]" * 1_100,
    }
    bodies = {
        name: f'[{{"id": 1}}, "{{}}", {{"id": 2, "extra": {extra}}}]'
        for name, extra in extras.items()
    }
    files_df = make_df(
        spark,
        schemas.SNAPSHOT_FILES,
        [dict(user_id=1, file_name=n, body=b) for n, b in bodies.items()],
    )
    assert values(ingest.scan_snapshots(files_df, workspace), "pos", "id") == [
        (0, "1"),
        (2, "2"),
    ]
    assert values(workspace.rejected_snapshots.read(), "problem") == [
        "nested 1,000 levels deep or more"
    ]
    assert values(profile_fields(explode_snapshots(files_df)), "field", "filled") == [
        ("extra", 1),
        ("id", 2),
    ]


def test_csv_columns_are_configurable(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        'day,"step count",floors\r\n2025-01-02,,x\r\n', encoding="utf-8-sig"
    )
    columns = CsvColumns(
        date="day", numeric=("step count", "floors"), zero_filled=("floors",)
    )
    expected = {
        "user_id": 1,
        "line_no": 1,
        "date": date(2025, 1, 2),
        "step count": None,
        "floors": 0,
    }
    assert rows(read_daily_csv(spark, str(tmp_path / "export.csv"), columns)) == [
        expected
    ]

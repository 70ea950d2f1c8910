"""Tests that streaming jobs match batch results despite out-of-order input and restarts."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from tests.brute_force import audit as slow_audit
from tests.brute_force import daily as slow_daily
from tests.brute_force import snapshots as slow_snapshots
from tests.brute_force import trends as slow_trends
from tests.helpers import assert_same_rows, rows, values
from tests.hostile_tables import read_tables
from vitalspark import schemas
from vitalspark.operators.daily import select_published_columns
from vitalspark.plans.workspace import Workspace
from vitalspark.sinks.table import Table
from vitalspark.sources.tables import read_table
from vitalspark.streaming import daily, ingest, monitoring, trends
from vitalspark.streaming.feeds import read_feed, replay, replay_in_order, replay_table


@pytest.fixture(scope="module")
def tables(hostile_dir):
    """Return the edge-case tables with their rows shuffled."""
    return {
        name: random.Random(5).sample(records, len(records))
        for name, records in read_tables(hostile_dir).items()
    }


class InputStreams:
    """One file source stream per input table, each reading a directory that the test writes to."""

    def __init__(self, spark, base_dir: Path, *table_names: str):
        self.folders = {name: base_dir / name for name in table_names}
        for path in self.folders.values():
            path.mkdir()
        self.streams = [
            read_feed(spark, str(self.folders[name]), schemas.INPUT_TABLES[name])
            for name in table_names
        ]

    def deliver(self, name: str, records: list[dict]) -> None:
        """Add a Parquet file, writing it under a hidden name first so a running query never reads a partial file."""
        input_dir = self.folders[name]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schemas.INPUT_TABLES[name])),
            input_dir / ".next",
        )
        (input_dir / ".next").rename(
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
        )

    def run_with_a_crash(self, tables, start_query) -> None:
        """Write the input in three chunks, restarting the query for each. The second run fails after its first append."""
        original_append = Table.append

        def append_and_fail(*args):
            original_append(*args)
            raise RuntimeError("power cut")

        for chunk in range(3):
            for name in self.folders:
                row_count = len(tables[name])
                self.deliver(
                    name,
                    tables[name][row_count * chunk // 3 : row_count * (chunk + 1) // 3],
                )
            if chunk != 1:
                start_query().awaitTermination()
                continue
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException, match="power cut"
            ):
                patch.setattr(Table, "append", append_and_fail)
                start_query().awaitTermination()


def test_ingest(spark, tmp_path, hostile_dir, tables):
    inputs = InputStreams(spark, tmp_path, "snapshot_files")
    workspace = Workspace(
        spark,
        str(tmp_path / "out"),
        initial_records=read_table(spark, hostile_dir, "raw_records"),
    )
    inputs.run_with_a_crash(
        tables, lambda: ingest.start_ingest(*inputs.streams, workspace)
    )
    assert_same_rows(
        rows(workspace.store.read().select(*schemas.ENVELOPE.names)),
        slow_snapshots.stream_ingest(tables),
    )
    invalid_files = [
        (f["user_id"], f["file_name"])
        for f in slow_snapshots.parse_snapshots(tables)
        if f["elements"] is None
    ]
    assert values(
        workspace.rejected_snapshots.read(), "user_id", "file_name"
    ) == sorted(invalid_files)


def test_new_records(spark, tmp_path, hostile_dir, tables, workspace):
    inputs = InputStreams(spark, tmp_path, "snapshot_files")
    existing_df = read_table(spark, hostile_dir, "raw_records")
    sorted_tables = {
        "snapshot_files": sorted(
            tables["snapshot_files"], key=lambda f: (f["landed_at"], f["file_name"])
        )
    }
    inputs.run_with_a_crash(
        sorted_tables,
        lambda: ingest.start_new_records(*inputs.streams, existing_df, workspace),
    )
    assert_same_rows(
        rows(ingest.new_records_table(workspace).read()),
        slow_snapshots.stream_new_records(tables),
    )


def test_daily_refresh(spark, tmp_path, tables, workspace):
    inputs = InputStreams(spark, tmp_path, *schemas.RECORD_TABLES.values())
    streams = dict(zip(schemas.RECORD_TABLES, inputs.streams, strict=True))
    inputs.run_with_a_crash(
        tables, lambda: daily.start_daily_refresh(streams, workspace)
    )
    result_df = select_published_columns(daily.live_daily_table(workspace).read())
    assert_same_rows(rows(result_df), slow_daily.daily_from_records(tables))


def test_cycle_date_change_rewrites_only_old_and_new_dates(spark, tmp_path, workspace):
    inputs = InputStreams(spark, tmp_path, "cycles")
    for batch in (
        [(1, "kept", "2025-06-01"), (2, "moved", "2025-06-02")],
        [(3, "moved", "2025-06-03")],
    ):
        inputs.deliver(
            "cycles",
            [
                dict(user_id=1, seq=seq, id=cycle_id, start_at=start)
                for seq, cycle_id, start in batch
            ],
        )
        daily.start_daily_refresh(
            {"cycle": inputs.streams[0]}, workspace
        ).awaitTermination()
    table = daily.live_daily_table(workspace)
    assert [date.day for date in values(table.read(), "date")] == [1, 3]
    assert [date.day for date in values(table.history(), "date")] == [1, 2, 2, 3]


@pytest.mark.parametrize("quiet_days", [1, 100], ids=["bulk", "small"])
def test_updates_rewrite_only_affected_dates_and_bulk_batch_skips_history_staging(
    spark, tmp_path, workspace, monkeypatch, quiet_days
):
    def make_cycle(cycle_id: str, start_day: int, updated_day: int = 1) -> dict:
        return dict(
            id=cycle_id,
            start_at=f"2025-06-0{start_day}",
            updated_at=f"2025-07-0{updated_day}",
        )

    def make_sleep(cycle_id: str, updated_day: int) -> dict:
        return dict(
            id="s",
            cycle_id=cycle_id,
            updated_at=f"2025-07-0{updated_day}",
            score={"respiratory_rate": 15.0},
        )

    stage_calls = []
    original_stage = daily.stage
    seq_numbers = iter(range(1_000))
    monkeypatch.setattr(
        daily,
        "stage",
        lambda df, purpose: stage_calls.append(purpose) or original_stage(df, purpose),
    )
    unchanged_cycles = [
        dict(id=f"quiet{n}", start_at=f"{1900 + n}-01-01") for n in range(quiet_days)
    ]
    inputs = InputStreams(spark, tmp_path, "cycles", "sleeps")
    for batch in (
        {
            "cycles": [
                *unchanged_cycles,
                make_cycle("a", 1),
                make_cycle("b", 2),
                make_cycle("c", 3),
                make_cycle("d", 5, 2),
            ],
            "sleeps": [make_sleep("a", 1)],
        },
        {
            "cycles": [make_cycle("c", 4, 2), make_cycle("d", 6)],
            "sleeps": [make_sleep("b", 2)],
        },
    ):
        for name, records in batch.items():
            inputs.deliver(
                name, [dict(row, user_id=1, seq=next(seq_numbers)) for row in records]
            )
        streams = dict(zip(("cycle", "sleep"), inputs.streams, strict=True))
        daily.start_daily_refresh(streams, workspace).awaitTermination()
    table = daily.live_daily_table(workspace)
    actual = values(table.read().where("year(date) = 2025"), "date", "resp_rate")
    assert [(date.day, rate) for date, rate in actual] == [
        (1, None),
        (2, 15.0),
        (4, None),
        (5, None),
    ]
    assert [
        df.where("year(date) < 2025").count() for df in (table.read(), table.history())
    ] == [quiet_days] * 2
    assert ("history" in stage_calls) == (quiet_days == 100)


def test_fatigue_alerts(spark, tmp_path, tables, workspace):
    inputs = InputStreams(spark, tmp_path, "daily_history")
    inputs.run_with_a_crash(
        tables, lambda: trends.start_fatigue_alerts(*inputs.streams, workspace)
    )
    assert_same_rows(
        rows(trends.alert_table(workspace).read()),
        slow_trends.stream_fatigue_alerts(tables),
    )


def test_weekly_rollup(spark, tmp_path, tables, workspace):
    inputs = InputStreams(spark, tmp_path, "daily_history")
    inputs.run_with_a_crash(
        tables, lambda: trends.start_weekly_rollup(*inputs.streams, workspace)
    )
    assert_same_rows(
        rows(trends.weekly_table(workspace).read()),
        slow_trends.stream_weekly_rollup(tables),
    )


def test_run_monitor(spark, tmp_path, tables, workspace):
    inputs = InputStreams(spark, tmp_path, "run_events", "fetch_log")
    inputs.run_with_a_crash(
        tables, lambda: monitoring.start_run_monitor(*inputs.streams, workspace)
    )
    assert_same_rows(
        rows(monitoring.run_status_table(workspace).read()),
        slow_audit.stream_run_monitor(tables),
    )


def test_fetch_health(spark, tmp_path, tables, workspace):
    inputs = InputStreams(spark, tmp_path, "fetch_log")
    inputs.run_with_a_crash(
        tables, lambda: monitoring.start_fetch_health(*inputs.streams, workspace)
    )
    assert_same_rows(
        rows(monitoring.fetch_health_table(workspace).read()),
        slow_audit.stream_fetch_health(tables),
    )


def test_query_keeps_running_with_trigger_interval(spark, tmp_path, tables, workspace):
    inputs = InputStreams(spark, tmp_path, "daily_history")
    original_conf = spark.conf.getAll
    query = trends.start_weekly_rollup(
        *inputs.streams, workspace, interval="100 milliseconds"
    )
    try:
        for count, row in enumerate(tables["daily_history"][:2], 1):
            inputs.deliver("daily_history", [row])
            query.processAllAvailable()
            assert (
                sum(values(trends.weekly_table(workspace).read(), "day_count")) == count
            )
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("in_order", [False, True])
def test_replay_emits_all_rows_across_micro_batches(spark, tmp_path, in_order):
    batches = []
    source_df = spark.range(300, numPartitions=2).selectExpr(
        "id", "timestamp_seconds(nullif(id, 0)) AS at"
    )
    for stream in replay_in_order(source_df, "at") if in_order else [replay(source_df)]:
        writer = stream.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(values(batch_df, "id"))
        )
        writer.option("checkpointLocation", str(tmp_path)).trigger(
            availableNow=True
        ).start().awaitTermination()
    emitted_ids = [n for batch in batches for n in batch]
    assert (len(batches), emitted_ids if in_order else sorted(emitted_ids)) == (
        3,
        list(range(300)),
    )


@pytest.mark.parametrize(("files", "in_place"), [(1, False), (4, False), (8, True)])
def test_replay_table_reads_in_place_given_enough_files(
    spark, tmp_path, files, in_place
):
    table_dir = tmp_path / "cycles.parquet"
    batches = []
    spark.range(240, numPartitions=files).selectExpr("id AS seq").write.parquet(
        str(table_dir)
    )
    stream = replay_table(spark, str(tmp_path), "cycles").selectExpr(
        "seq", "_metadata.file_path AS path"
    )
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(rows(batch_df))
    )
    writer.option("checkpointLocation", str(tmp_path / "state")).trigger(
        availableNow=True
    ).start().awaitTermination()
    emitted_rows = [row for batch in batches for row in batch]
    assert (len(batches), sorted(row["seq"] for row in emitted_rows)) == (
        3,
        list(range(240)),
    )
    assert {str(table_dir) in row["path"] for row in emitted_rows} == {in_place}

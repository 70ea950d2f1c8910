"""The command line: one subcommand per job, all working on a workspace folder."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import UTC, datetime
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from vitalspark import schemas
from vitalspark.functions.times import DEFAULT_WEEK_END, WEEKDAYS, to_instant
from vitalspark.operators import ranges, runs
from vitalspark.operators.trends import DAYS_BACK, Thresholds
from vitalspark.operators.weekly import ReportSettings
from vitalspark.plans import daily, ingest, loads, weekly
from vitalspark.plans.workspace import Workspace
from vitalspark.queries.catalog import QUERIES
from vitalspark.session import create_session
from vitalspark.sinks.table import Table
from vitalspark.sources.daily_csv import read_daily_csv
from vitalspark.sources.folders import read_snapshots
from vitalspark.sources.service import LiveService, PagedService, RecordedService
from vitalspark.sources.tables import read_records
from vitalspark.streaming import inbox


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code, which is 1 if a load has failed runs."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("vitalspark").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_session()
    return args.run(
        args,
        Workspace(
            spark, args.workspace, csv_per_user=args.csv_per_user, buckets=args.buckets
        ),
    )


def _pull(args: argparse.Namespace, workspace: Workspace) -> int:
    build_daily = args.command == "pull-and-build"
    return _report_outcomes(
        loads.pull(
            *_load_inputs(args, workspace),
            build_daily=build_daily,
            **_pull_options(args),
        )
    )


def _backfill(args: argparse.Namespace, workspace: Workspace) -> int:
    names = (
        "since",
        "days",
        "until",
        "chunk_hours",
        "page_size",
        "build_daily",
        "load_id",
    )
    return _report_outcomes(
        loads.backfill(
            *_load_inputs(args, workspace),
            **{name: getattr(args, name) for name in names},
        )
    )


def _refresh(args: argparse.Namespace, workspace: Workspace) -> int:
    result = loads.refresh(
        *_load_inputs(args, workspace), _report_settings(args), **_pull_options(args)
    )
    print("Weekly report:", workspace.weekly_csv.path)
    return _report_outcomes(result.outcomes)


def _ingest(args: argparse.Namespace, workspace: Workspace) -> int:
    snapshots = read_snapshots(workspace.spark, args.raw)
    ingest.ingest_snapshots(snapshots, workspace, update_existing=not args.insert_only)
    return 0


def _build_daily(args: argparse.Namespace, workspace: Workspace) -> int:
    bounds = {"start": args.rebuild_from, "end": args.rebuild_to}
    if args.tables:
        daily.rebuild_range(
            read_records(workspace.spark, args.tables), workspace, **bounds
        )
    else:
        latest_only = not (args.raw or args.full_rebuild or any(bounds.values()))
        snapshots = read_snapshots(
            workspace.spark, args.raw or workspace.path("raw"), for_latest=latest_only
        )
        daily.build_daily(
            snapshots, workspace, full_rebuild=args.full_rebuild, **bounds
        )
    print("Daily table:", workspace.daily_csv.path)
    return 0


def _weekly_report(args: argparse.Namespace, workspace: Workspace) -> int:
    settings = _report_settings(args)
    if args.daily_csv:
        weekly.publish_weekly_from_csv(
            read_daily_csv(workspace.spark, args.daily_csv), workspace, settings
        )
    elif workspace.daily.exists():
        weekly.publish_weekly(workspace.daily.read(), workspace, settings)
    else:
        raise FileNotFoundError(
            f"No daily table in {workspace.root}; run build-daily or pass --daily-csv"
        )
    print("Weekly report:", workspace.weekly_csv.path)
    return 0


def _status(args: argparse.Namespace, workspace: Workspace) -> int:
    events = workspace.run_events.read()
    workspace.run_log.replace(runs.run_log(events))
    summaries = workspace.run_summaries.replace(
        runs.summarize_runs(events, workspace.fetch_log.read())
    )
    summaries.groupBy("service", "ok").count().orderBy("service", "ok").show()
    print(
        "Stale accounts:",
        runs.find_stale_accounts(events, args.look_back_hours).filter("stale").count(),
    )
    return 0


def _stream(args: argparse.Namespace, workspace: Workspace) -> int:
    inbox.start_job(args.job, args.inbox, workspace, args.interval).awaitTermination()
    return 0


def _query(args: argparse.Namespace, workspace: Workspace) -> int:
    result_table = Table(workspace.spark, workspace.path(f"results/{args.name}"))
    result_table.replace(QUERIES[args.name](workspace.spark, args.tables)).show()
    print("Result:", *result_table.folders())
    return 0


def _load_inputs(
    args: argparse.Namespace, workspace: Workspace
) -> tuple[DataFrame, PagedService, Workspace]:
    spark = workspace.spark
    if args.requests:
        requests = spark.read.parquet(args.requests)
    else:
        rows = [(user_id, user_id, args.now) for user_id in set(args.user)]
        requests = spark.createDataFrame(
            rows, "request_id BIGINT, user_id BIGINT, requested_at TIMESTAMP"
        )
    if args.replay:
        return (
            requests,
            RecordedService(
                spark.read.schema(schemas.API_RESPONSES).parquet(args.replay)
            ),
            workspace,
        )
    return (
        requests,
        LiveService(resolve_name(args.fetch_page), connections=args.connections),
        workspace,
    )


def _pull_options(args: argparse.Namespace) -> dict[str, object]:
    return {
        name: getattr(args, name)
        for name in ("since", "since_hours", "page_size", "load_id")
    }


def _report_settings(args: argparse.Namespace) -> ReportSettings:
    thresholds = Thresholds(
        **{field.name: getattr(args, field.name) for field in fields(Thresholds)}
    )
    return ReportSettings(args.days_back, thresholds, args.week_end)


def _report_outcomes(outcomes: DataFrame) -> int:
    counts = dict(outcomes.groupBy("status").count().collect())
    print(
        "Runs:",
        ", ".join(f"{count} {status}" for status, count in sorted(counts.items()))
        or "none",
    )
    return int(any(status != "ok" for status in counts))


def _build_load_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    request_group = parser.add_mutually_exclusive_group(required=True)
    request_group.add_argument("--user", type=int, nargs="+", help="the users to load")
    request_group.add_argument(
        "--requests", metavar="PARQUET", help="a table of load requests"
    )
    service_group = parser.add_mutually_exclusive_group(required=True)
    service_group.add_argument(
        "--fetch-page",
        metavar="MODULE:FUNCTION",
        help="the function that requests one page",
    )
    service_group.add_argument(
        "--replay", metavar="PARQUET", help="a table of recorded responses"
    )
    parser.add_argument("--connections", type=int, help="the most fetches at a time")
    parser.add_argument(
        "--now",
        type=to_instant,
        default=datetime.now(UTC),
        help="when the --user requests are made",
    )
    parser.add_argument(
        "--since", type=to_instant, help="start of the range, as a date or ISO time"
    )
    parser.add_argument(
        "--limit",
        dest="page_size",
        type=int,
        default=ranges.MAX_PAGE_SIZE,
        help="records per page",
    )
    parser.add_argument("--load-id", help="the id of a stopped load to resume")
    return parser


def _build_report_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--days-back",
        type=int,
        default=DAYS_BACK,
        help="how far before a user's last date to start",
    )
    parser.add_argument(
        "--week-end",
        choices=WEEKDAYS,
        default=DEFAULT_WEEK_END,
        help="the last day of a week",
    )
    for field in fields(Thresholds):
        flag = "--" + field.name.replace("_", "-")
        parser.add_argument(
            flag,
            type=float,
            default=field.default,
            help="flag threshold (default %(default)s)",
        )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vitalspark", description=__doc__)
    parser.add_argument("--workspace", required=True, help="the folder for all outputs")
    parser.add_argument(
        "--csv-per-user",
        action="store_true",
        help="write separate CSV files for every user",
    )
    parser.add_argument(
        "--buckets", type=int, help="into how many parts to split new tables by user"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    pull_parser = _build_load_parser()
    pull_parser.add_argument(
        "--since-hours",
        type=int,
        default=ranges.LOOK_BACK_HOURS,
        help="look-back without --since",
    )
    add_command("pull", _pull, "load recent records", pull_parser)
    add_command(
        "pull-and-build",
        _pull,
        "load recent records and build the daily table from them",
        pull_parser,
    )
    add_command(
        "refresh",
        _refresh,
        "pull, rebuild all days and publish the weekly report",
        pull_parser,
        _build_report_parser(),
    )

    backfill_parser = add_command(
        "backfill",
        _backfill,
        "load a historical range window by window",
        _build_load_parser(),
    )
    backfill_parser.add_argument(
        "--days",
        type=int,
        default=ranges.BACKFILL_DAYS,
        help="length of the range without --since",
    )
    backfill_parser.add_argument(
        "--until", type=to_instant, help="end of the range, exclusive"
    )
    backfill_parser.add_argument(
        "--chunk-hours", type=int, default=ranges.CHUNK_HOURS, help="length of a window"
    )
    backfill_parser.add_argument(
        "--build-daily",
        action="store_true",
        help="then rebuild the daily table of the range",
    )

    ingest_parser = add_command(
        "ingest", _ingest, "merge a folder of snapshots into the record store"
    )
    ingest_parser.add_argument("--raw", required=True, help="the folder of snapshots")
    ingest_parser.add_argument(
        "--insert-only", action="store_true", help="never change a stored record"
    )

    daily_parser = add_command(
        "build-daily", _build_daily, "build and publish the daily table"
    )
    source_group = daily_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--raw", help="a folder of snapshots other than the workspace's own"
    )
    source_group.add_argument("--tables", help="a folder of Parquet record tables")
    daily_parser.add_argument(
        "--full-rebuild",
        action="store_true",
        help="read all snapshots, not only the newest",
    )
    daily_parser.add_argument(
        "--rebuild-from", type=to_instant, help="rebuild from this date or time on"
    )
    daily_parser.add_argument(
        "--rebuild-to",
        type=to_instant,
        help="rebuild up to this date or time, exclusive",
    )

    report_parser = add_command(
        "weekly-report",
        _weekly_report,
        "publish the weekly report",
        _build_report_parser(),
    )
    report_parser.add_argument(
        "--daily-csv",
        help="daily CSV files to read instead of the workspace's daily table",
    )

    status_parser = add_command(
        "status",
        _status,
        "write the run log and run summaries, and count stale accounts",
    )
    status_parser.add_argument(
        "--look-back-hours",
        type=float,
        default=ranges.LOOK_BACK_HOURS,
        help="when a success is stale",
    )

    stream_parser = add_command(
        "stream", _stream, "keep a table current as files arrive"
    )
    stream_parser.add_argument("job", choices=inbox.JOBS)
    stream_parser.add_argument(
        "--inbox",
        required=True,
        help="a folder with one subfolder of Parquet files per input table",
    )
    stream_parser.add_argument(
        "--interval",
        help="keep running, with a batch every so often, such as '5 minutes'",
    )

    query_parser = add_command(
        "query", _query, "run a ready-made query and write its result"
    )
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--tables", required=True, help="the folder of Parquet input tables"
    )
    return parser

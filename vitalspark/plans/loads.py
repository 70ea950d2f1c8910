"""Load jobs for the paginated service: incremental pulls, backfills and standalone batches.

A *load* processes a table of requests, and each request is logged as a *run*. A request requires
``request_id``, ``user_id`` and ``requested_at``. It may also set its own options (see
``schemas.LOAD_REQUESTS``); unset options default to the function arguments. A failed run is reported
in the returned outcomes and does not affect other runs.

To resume an interrupted load, call it again with the same ``load_id``: data that was already fetched and
written is skipped. Using a new id reruns the requests from scratch, which is also safe because
upserts into the record store are idempotent.
"""

import logging
import uuid
from collections.abc import Callable, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame

from vitalspark import schemas
from vitalspark.functions.sql import to_columns, listed, string_list, string_literal
from vitalspark.functions.times import TimeLike, to_instant
from vitalspark.operators import loads, ranges
from vitalspark.operators.dialects import build_daily_from_snapshots
from vitalspark.operators.merge import build_record_envelopes
from vitalspark.operators.normalize import add_missing_columns, union_batches
from vitalspark.operators.pages import explode_fetched_records
from vitalspark.operators.ranking import top_per_key
from vitalspark.operators.snapshots import explode_snapshots
from vitalspark.operators.weekly import DEFAULT_REPORT_SETTINGS, ReportSettings
from vitalspark.plans.daily import publish_build, write_daily_from_store
from vitalspark.plans.weekly import publish_weekly
from vitalspark.plans.workspace import Workspace, format_error
from vitalspark.schemas import FETCH_KEY, STORE_KEY
from vitalspark.session import materialize, run_concurrently, stage
from vitalspark.sinks.landing import snapshot_name_expr
from vitalspark.sinks.store import IngestResult, register_latest_views
from vitalspark.sources.service import PagedService

log = logging.getLogger(__name__)

_RUN_ORDER = ("requested_at", "request_id")

# Callback invoked as the final step of a load, with the run outcomes and fetched batches.
BuildFn = Callable[[DataFrame, DataFrame], object]


class RefreshResult(NamedTuple):
    """The run outcomes and published weekly report of a refresh."""

    outcomes: DataFrame
    report: DataFrame


def pull(
    requests: DataFrame,
    service: PagedService,
    workspace: Workspace,
    *,
    since: TimeLike | None = None,
    since_hours: int = ranges.LOOK_BACK_HOURS,
    page_size: int = ranges.MAX_PAGE_SIZE,
    build_daily: bool = False,
    load_id: str | None = None,
) -> DataFrame:
    """Fetch, land, log and upsert recent records, and return the outcome of each run.

    A run stores nothing unless all four of its fetches succeed. With ``build_daily``, each user's daily
    table is then overwritten using only the records from their latest successful run.
    """

    def build_daily_tables(outcomes: DataFrame, batches: DataFrame) -> None:
        latest_runs = _get_latest_run_per_user(outcomes.filter("status = 'ok'"))
        entries = loads.batches_to_entries(
            batches.join(latest_runs, "request_id", "semi")
        )
        publish_build(build_daily_from_snapshots(entries), workspace)

    pull_requests = _with_defaults(
        requests,
        ranges.PULL_COMMANDS,
        since_text=since,
        since_hours=since_hours,
        page_limit=page_size,
    )
    return _run_load(
        pull_requests,
        service,
        workspace,
        load_id or _generate_load_id(),
        build_daily_tables if build_daily else None,
    )


def backfill(
    requests: DataFrame,
    service: PagedService,
    workspace: Workspace,
    *,
    since: TimeLike | None = None,
    days: int = ranges.BACKFILL_DAYS,
    until: TimeLike | None = None,
    chunk_hours: int = ranges.CHUNK_HOURS,
    page_size: int = ranges.MAX_PAGE_SIZE,
    build_daily: bool = False,
    history: DataFrame | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Load historical ranges in windows of ``chunk_hours`` and return the outcome of each run.

    A run keeps the windows preceding its first failed window. It also fails if a long window has no cycle
    or no recovery records. With ``build_daily``, the range of each user's latest successful run is then
    rebuilt from ``history`` (by default, the snapshots landed before this load) and that run's records.
    A request can opt out of the rebuild by setting its ``build_daily`` column to false or null.
    """
    load_id = load_id or _generate_load_id()
    build_condition = "build_daily" if "build_daily" in requests.columns else "true"

    def build_daily_tables(outcomes: DataFrame, batches: DataFrame) -> None:
        latest_runs = _get_latest_run_per_user(
            outcomes.filter(f"status = 'ok' AND {build_condition}")
        )
        prior_snapshots = (
            _read_entries_from_other_loads(workspace, load_id)
            if history is None
            else history
        )
        prior_entries = explode_snapshots(
            prior_snapshots.join(latest_runs, "user_id", "semi")
        ).selectExpr("*", "false AS is_new")
        new_entries = loads.batches_to_entries(
            batches.join(latest_runs, "request_id", "semi"), keep=["true AS is_new"]
        )
        daily_build = build_daily_from_snapshots(
            prior_entries.unionByName(new_entries),
            order=("is_new", "file_name", "pos"),
            ranges=latest_runs,
        )
        publish_build(daily_build, workspace)

    backfill_requests = _with_defaults(
        requests,
        ["backfill"],
        since_text=since,
        days_back=days,
        until_text=until,
        chunk_hours=chunk_hours,
        page_limit=page_size,
    )
    return _run_load(
        backfill_requests,
        service,
        workspace,
        load_id,
        build_daily_tables if build_daily else None,
    )


def refresh(
    requests: DataFrame,
    service: PagedService,
    workspace: Workspace,
    settings: ReportSettings = DEFAULT_REPORT_SETTINGS,
    **pull_options,
) -> RefreshResult:
    """Run the scheduled pipeline: pull, rebuild the daily table from the store, and publish the weekly report."""
    outcomes = pull(requests, service, workspace, **pull_options)
    return RefreshResult(
        outcomes, publish_weekly(write_daily_from_store(workspace), workspace, settings)
    )


def log_fetches(
    requests: DataFrame,
    service: PagedService,
    workspace: Workspace,
    load_id: str | None = None,
) -> DataFrame:
    """Fetch and land the requested windows without updating the store, and return the new fetch log rows."""
    load_id = load_id or _generate_load_id()
    batches = _fetch_windows(
        _requests_to_runs(requests, load_id), service, workspace, load_id
    )
    return _land_and_log(batches.filter("NOT surplus"), workspace, load_id)


def read_collections(
    fetches: DataFrame, service: PagedService, workspace: Workspace
) -> DataFrame:
    """Return the records of all successful fetches, and append failures with their reason to ``failed_fetches``."""
    fetch_results = stage(service.read(fetches), "fetched")
    failures = fetch_results.filter("outcome != 'ok'")
    workspace.failed_fetches.append(
        failures.select(*FETCH_KEY, "outcome", "detail", "attempts", "wait_seconds")
    )
    return explode_fetched_records(fetch_results)


def persist_batches(
    fetches: DataFrame,
    service: PagedService,
    workspace: Workspace,
    order_by: str,
    load_id: str | None = None,
) -> DataFrame:
    """Fetch, land, log and upsert standalone batches, and return the number of records inserted per batch.

    ``fetches`` must also contain ``user_id``, ``requested_at`` and ``until``. Batches are upserted in the
    order of the ``order_by`` column, whose values must be unique.
    """
    load_id = load_id or _generate_load_id()
    batches = workspace.batches.written(load_id)
    if batches is None:
        fetches_with_metadata = fetches.drop("command").selectExpr(
            "*",
            "'persist' AS command",
            _run_id_expr(load_id),
            "coalesce(until, requested_at) AS window_end",
            "current_timestamp() AS fetched_at",
            _file_name_expr(load_id, order_by),
        )
        batches = workspace.batches.append(
            loads.fetches_to_batches(service.read(fetches_with_metadata)), load_id
        )
    ingest_result, _ = run_concurrently(
        workspace.spark,
        lambda: _persist_to_store(batches, workspace, [order_by], load_id),
        lambda: workspace.landing.land_failed(batches.filter("NOT ok"), load_id),
    )
    first_batch_per_inserted_key = (
        _build_envelopes(batches, [order_by])
        .groupBy(*STORE_KEY)
        .agg(*to_columns(f"min({order_by}) AS {order_by}"))
        .join(ingest_result.rows.filter("action = 'inserted'"), list(STORE_KEY), "semi")
    )
    return batches.join(
        first_batch_per_inserted_key.groupBy(order_by).count(), order_by, "left"
    ).selectExpr(
        *FETCH_KEY,
        "user_id",
        "ok",
        "IF(ok, 200, 0) AS status_code",
        "record_count",
        "coalesce(count, 0) AS inserted",
    )


def _run_load(
    requests: DataFrame,
    service: PagedService,
    workspace: Workspace,
    load_id: str,
    build_fn: BuildFn | None,
) -> DataFrame:
    """Log start events, execute the runs, and log finish events even if the load raises."""
    log.info("Load %s starts; pass this id to resume it", load_id)
    spark = workspace.spark
    runs = materialize(_requests_to_runs(requests, load_id))
    try:
        _, fetched_batches = run_concurrently(
            spark,
            lambda: workspace.run_events.append(
                loads.build_start_events(runs), f"{load_id}.start"
            ),
            lambda: _fetch_windows(runs, service, workspace, load_id),
        )
        batches = fetched_batches.filter("NOT surplus")
        _, _, outcomes = run_concurrently(
            spark,
            lambda: _persist_to_store(
                batches, workspace, (*_RUN_ORDER, "window_index"), load_id
            ),
            lambda: workspace.window_metrics.append(
                loads.window_metrics(batches), load_id
            ),
            lambda: materialize(loads.compute_run_outcomes(runs, fetched_batches)),
        )
        if build_fn:
            build_fn(outcomes, batches)
    except Exception as exc:
        error_literal = string_literal(format_error(exc))
        _finalize_runs(
            runs.selectExpr(
                "* EXCEPT (error)", "'aborted' AS status", f"{error_literal} AS error"
            ),
            workspace,
            None,
        )
        raise
    _finalize_runs(outcomes, workspace, f"{load_id}.finish")
    return outcomes


def _finalize_runs(
    outcomes: DataFrame, workspace: Workspace, label: str | None
) -> None:
    run_concurrently(
        workspace.spark,
        lambda: workspace.run_events.append(loads.build_finish_events(outcomes), label),
        lambda: workspace.load_metrics.append(loads.build_run_metrics(outcomes), label),
    )


def _fetch_windows(
    runs: DataFrame, service: PagedService, workspace: Workspace, load_id: str
) -> DataFrame:
    """Fetch the batches of a load and checkpoint them so that service calls are not repeated.

    A live service is queried in rounds that double in size (1, 2, 4, ... windows), and failed runs are excluded from
    later rounds. A run therefore wastes fewer window fetches than it has loaded, while long ranges still load in parallel.
    """

    def fetch_or_restore(fetches: DataFrame, label: str) -> DataFrame:
        if (batches := workspace.batches.written(label)) is not None:
            return batches
        batches = loads.fetches_to_batches(
            service.read(fetches), "command = 'backfill' AND endpoint = 'workout'"
        )
        batches_with_metadata = batches.selectExpr(
            "*",
            "current_timestamp() AS fetched_at",
            _file_name_expr(load_id, "window_index"),
        )
        return workspace.batches.append(batches_with_metadata, label)

    pending_fetches = loads.plan_fetches(runs)
    round_results = []
    if not service.live:
        return loads.stop_at_first_failure(fetch_or_restore(pending_fetches, load_id))
    for round_number in count(1):
        round_condition = f"window_index < {2**round_number}"
        round_results.append(
            fetch_or_restore(
                pending_fetches.filter(round_condition), f"{load_id}.{round_number}"
            )
        )
        pending_fetches = pending_fetches.filter(f"NOT {round_condition}").join(
            round_results[-1].filter("NOT ok"), "request_id", "anti"
        )
        if pending_fetches.isEmpty():
            return loads.stop_at_first_failure(union_batches(round_results))


def _land_and_log(batches: DataFrame, workspace: Workspace, load_id: str) -> DataFrame:
    workspace.landing.land(loads.batches_to_entries(batches), load_id)
    return workspace.fetch_log.append(loads.build_fetch_log_rows(batches), load_id)


def _persist_to_store(
    batches: DataFrame, workspace: Workspace, order_columns: Sequence[str], load_id: str
) -> IngestResult:
    ingest_result, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.store.upsert(
            _build_envelopes(batches, order_columns), order_columns, load_id
        ),
        lambda: _land_and_log(batches, workspace, load_id),
    )
    register_latest_views(workspace.store.read())
    return ingest_result


def _build_envelopes(batches: DataFrame, order_columns: Sequence[str]) -> DataFrame:
    passthrough_columns = sorted({"request_id", *order_columns})
    return build_record_envelopes(
        loads.batches_to_entries(batches, passthrough_columns), keep=passthrough_columns
    )


def _read_entries_from_other_loads(workspace: Workspace, load_id: str) -> DataFrame:
    return workspace.landing.entries().filter(
        f"NOT endswith(file_name, {string_literal(f'_{load_id}.json')})"
    )


def _get_latest_run_per_user(outcomes: DataFrame) -> DataFrame:
    latest_runs = top_per_key(outcomes, ["user_id"], _RUN_ORDER)
    return materialize(
        latest_runs.select("user_id", "request_id", "range_start", "range_end")
    )


def _with_defaults(
    requests: DataFrame, commands: Sequence[str], **defaults: TimeLike | int | None
) -> DataFrame:
    """Fill null request options from ``defaults`` and filter the requests to ``commands``."""
    default_literals = {"command": string_literal(commands[0])}
    for name, value in defaults.items():
        if value is not None:
            default_literals[name] = (
                str(value)
                if isinstance(value, int)
                else string_literal(to_instant(value).isoformat())
            )
    coalesce_exprs = [
        f"coalesce({name}, {default_literals.get(name, 'NULL')}) AS {name}"
        for name in schemas.LOAD_REQUESTS.names
    ]
    conformed_requests = add_missing_columns(requests, schemas.LOAD_REQUESTS)
    return conformed_requests.selectExpr(*coalesce_exprs).filter(
        f"command IN ({string_list(commands)})"
    )


def _requests_to_runs(requests: DataFrame, load_id: str) -> DataFrame:
    return ranges.resolve_ranges(requests).selectExpr(
        "*", _run_id_expr(load_id), "current_timestamp() AS started_at"
    )


def _generate_load_id() -> str:
    return uuid.uuid4().hex[:12]


def _run_id_expr(load_id: str) -> str:
    return f"{string_literal(load_id + '-')} || request_id AS run_id"


def _file_name_expr(load_id: str, sequence_column: str) -> str:
    zero_padded_ids = listed(
        f"format_string('%019d', {column})"
        for column in ("request_id", sequence_column)
    )
    return f"{snapshot_name_expr('endpoint', 'requested_at', zero_padded_ids, string_literal(load_id))} AS file_name"

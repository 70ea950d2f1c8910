"""Reference implementations of the audit queries over the run and fetch logs."""

from tests.brute_force.basics import (
    ENDPOINTS,
    HOUR,
    distinct,
    groups,
    parse_timestamp,
    enumerate_objects,
    try_parse_json,
    select_fields,
    filter_by_type,
)
from tests.brute_force.loads import split_time_range
from tests.brute_force.snapshots import parse_snapshots

RUN_KEY = ("user_id", "run_id")


def run_log(tables):
    runs = {}
    for event in sorted(
        distinct(tables["run_events"]), key=lambda row: row["event_id"]
    ):
        key = (event["user_id"], event["run_id"])
        if event["phase"] == "start":
            service = filter_by_type(
                (try_parse_json(event["params_json"], dict) or {}).get("cmd"), str
            )
            state = {
                "service": service,
                "started_at": event["logged_at"],
                "finished_at": None,
                "ok": None,
            }
            runs[key] = {**select_fields(event, *RUN_KEY, "params_json"), **state}
        elif event["phase"] == "finish" and key in runs:
            runs[key].update(finished_at=event["logged_at"], ok=event["ok"])
    return list(runs.values())


def get_runs_with_fetches(tables):
    fetches_by_run = groups(distinct(tables["fetch_log"]), *RUN_KEY)
    return [
        (run, fetches_by_run[run["user_id"], run["run_id"]]) for run in run_log(tables)
    ]


def get_planned_windows(run):
    params = try_parse_json(run["params_json"], dict) or {}
    start = parse_timestamp(params.get("range_start"))
    end = parse_timestamp(params.get("range_end"))
    hours = filter_by_type(params.get("chunk_hours"), int) or 0
    return (
        split_time_range(start, end, hours)
        if run["service"] == "backfill" and start and end and hours > 0
        else []
    )


def endpoints_done(fetches):
    return len({row["endpoint"] for row in fetches if row["ok"]} & set(ENDPOINTS))


def summarise_run(run, fetches):
    failures = [row for row in fetches if not row["ok"]]
    first_failure = min(
        failures,
        key=lambda row: (row["window_start"], row["error"] is None, row["error"]),
        default={},
    )
    ok_by_endpoint = groups((row for row in fetches if row["ok"]), "endpoint")
    return {
        **select_fields(run, *RUN_KEY, "service", "ok"),
        "duration_s": run["finished_at"]
        and max(0.0, (run["finished_at"] - run["started_at"]).total_seconds()),
        "windows_planned": len(get_planned_windows(run)) or None,
        "windows_ok": sum(
            endpoints_done(group) == 4
            for group in groups(fetches, "window_start", "window_end").values()
        ),
        **{
            f"{name}_records": sum(row["record_count"] for row in ok_by_endpoint[name])
            for name in ENDPOINTS
        },
        "failed_window_start": first_failure.get("window_start"),
        "error": first_failure.get("error"),
    }


def run_summary(tables):
    return [
        summarise_run(run, fetches) for run, fetches in get_runs_with_fetches(tables)
    ]


def last_success(tables):
    successes = []
    for run, fetches in get_runs_with_fetches(tables):
        if run["ok"]:
            summary = summarise_run(run, fetches)
            successes.append(
                {
                    **select_fields(run, *RUN_KEY, "finished_at"),
                    "service": "unknown" if run["service"] is None else run["service"],
                    "duration_s": summary["duration_s"],
                    "records": sum(
                        summary[f"{endpoint}_records"] for endpoint in ENDPOINTS
                    ),
                }
            )
    successes.sort(key=lambda run: (run["finished_at"], run["run_id"]))
    for user_runs in groups(successes, "user_id").values():
        yield from (
            {**runs[-1], "is_latest": runs[-1] is user_runs[-1]}
            for runs in groups(user_runs, "service").values()
        )


def count_empty_windows(fetches, endpoints=None):
    selected = [
        row for row in fetches if endpoints is None or row["endpoint"] in endpoints
    ]
    return sum(
        r["ok"]
        and r["record_count"] == 0
        and r["window_end"] - r["window_start"] > 6 * HOUR
        for r in selected
    )


def empty_window_guardrail(tables):
    for fetches in groups(distinct(tables["fetch_log"]), *RUN_KEY).values():
        empty_required = count_empty_windows(fetches, ("cycle", "recovery"))
        yield dict(
            select_fields(fetches[0], *RUN_KEY),
            empty_any=count_empty_windows(fetches),
            empty_required=empty_required,
            passed=not empty_required,
        )


def backfill_resume(tables):
    for run, fetches in get_runs_with_fetches(tables):
        fetches_by_window = groups(fetches, "window_start", "window_end")
        for window_index, window in enumerate(
            [] if run["ok"] else get_planned_windows(run), 1
        ):
            if endpoints_done(fetches_by_window[window]) < 4:
                yield {
                    **select_fields(run, *RUN_KEY),
                    "window_index": window_index,
                    "window_start": window[0],
                    "window_end": window[1],
                    "endpoints_done": endpoints_done(fetches_by_window[window]),
                    "failed": any(not row["ok"] for row in fetches_by_window[window]),
                }


def fetch_coverage_gaps(tables):
    ok_fetches = [
        row
        for row in tables["fetch_log"]
        if row["ok"] and row["window_start"] < row["window_end"]
    ]
    for (user_id, endpoint), fetches in groups(
        ok_fetches, "user_id", "endpoint"
    ).items():
        for start in {row["window_end"] for row in fetches}:
            end = min(
                (row["window_start"] for row in fetches if row["window_end"] > start),
                default=start,
            )
            if end > start:
                hours = (end - start) / HOUR
                yield dict(
                    user_id=user_id,
                    endpoint=endpoint,
                    gap_start=start,
                    gap_end=end,
                    gap_hours=hours,
                )


def fetch_file_reconciliation(tables):
    ok_fetches = [
        row
        for row in distinct(tables["fetch_log"])
        if row["ok"] and row["raw_path"] is not None
    ]
    fetches_by_file = groups(
        [{**row, "name": row["raw_path"].split("/")[-1]} for row in ok_fetches],
        "user_id",
        "name",
    )
    elements_by_file = {
        (file["user_id"], file["file_name"]): file["elements"]
        for file in parse_snapshots(tables)
    }
    for key in {*fetches_by_file, *elements_by_file}:
        fetch_count = len(fetches_by_file[key])
        expected_count = sum(row["record_count"] for row in fetches_by_file[key])
        actual_count = (
            None
            if elements_by_file.get(key) is None
            else len(enumerate_objects(elements_by_file[key]))
        )
        checks = {
            "missing": key not in elements_by_file,
            "invalid": actual_count is None,
            "unlogged": fetch_count == 0,
            "overwritten": fetch_count > 1,
            "count_differs": expected_count != actual_count,
            "ok": True,
        }
        yield {
            "user_id": key[0],
            "file_name": key[1],
            "logged_fetches": fetch_count,
            "logged_records": expected_count,
            "file_records": actual_count,
            "status": next(status for status, applies in checks.items() if applies),
        }


def stale_accounts(tables):
    now = max((event["logged_at"] for event in tables["run_events"]), default=None)
    for user_id, runs in groups(run_log(tables), "user_id").items():
        last_success_at = max(
            (run["finished_at"] for run in runs if run["ok"]), default=None
        )
        later_outcomes = [
            run["ok"]
            for run in runs
            if last_success_at is None or run["started_at"] > last_success_at
        ]
        yield {
            "user_id": user_id,
            "last_success_at": last_success_at,
            "hours_since": last_success_at and (now - last_success_at) / HOUR,
            "stale": last_success_at is None or now - last_success_at > 48 * HOUR,
            "failed_since": later_outcomes.count(False),
            "open_since": later_outcomes.count(None),
        }


def stream_run_monitor(tables):
    fetches_by_run = groups(distinct(tables["fetch_log"]), *RUN_KEY)
    runs = groups(run_log(tables), *RUN_KEY)
    for key in {*fetches_by_run, *groups(tables["run_events"], *RUN_KEY)}:
        empty_required = count_empty_windows(fetches_by_run[key], ("cycle", "recovery"))
        states = {
            None: "open",
            False: "failed",
            True: "suspect" if empty_required else "ok",
        }
        yield {
            "user_id": key[0],
            "run_id": key[1],
            "state": states[runs[key][0]["ok"]] if key in runs else "no_start",
            "fetches": len(fetches_by_run[key]),
            "failed_fetches": sum(not row["ok"] for row in fetches_by_run[key]),
            "empty_required": empty_required,
        }


def stream_fetch_health(tables):
    fetches = [
        {
            **row,
            "hour_start": row["fetched_at"].replace(minute=0, second=0, microsecond=0),
        }
        for row in distinct(tables["fetch_log"])
    ]
    for group in groups(fetches, "endpoint", "hour_start").values():
        record_counts = [row["record_count"] for row in group if row["ok"]]
        yield {
            **select_fields(group[0], "endpoint", "hour_start"),
            "fetches": len(group),
            "failed_fetches": len(group) - len(record_counts),
            "empty_fetches": record_counts.count(0),
            "records": sum(record_counts),
        }

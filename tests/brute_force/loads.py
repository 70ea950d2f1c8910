"""Reference implementations of the pagination, pull and backfill queries."""

import re
from collections import Counter

from tests.brute_force.basics import (
    DAY,
    ENDPOINTS,
    HOUR,
    distinct,
    groups,
    parse_timestamp,
    enumerate_objects,
    try_parse_json,
    select_fields,
    record_id,
    filter_by_type,
)
from tests.brute_force.snapshots import (
    STORED_COLUMNS,
    daily_from_files,
    daily_from_stored,
    build_envelopes,
    build_initial_store,
    merge,
    parse_snapshots,
)
from tests.brute_force.trends import report

FETCH_KEY = ("request_id", "endpoint", "window_start")


def responses(tables):
    return sorted(distinct(tables["api_responses"]), key=lambda row: row["response_id"])


def is_retryable(response):
    return response["status_code"] == 429 or 500 <= response["status_code"] <= 599


def next_token(page):
    return (
        filter_by_type(page.get("nextToken"), str)
        or filter_by_type(page.get("next_token"), str)
        or None
    )


def walk(rows):
    """Follow the pagination tokens of one fetch and return its outcome and the successfully parsed pages."""
    responses_by_token, token, seen_tokens, pages = (
        groups(rows, "page_token"),
        None,
        set(),
        [],
    )
    while len(pages) < 200:
        if token not in responses_by_token:
            return "missing_page", pages
        response = next(
            (row for row in responses_by_token[token][:7] if not is_retryable(row)),
            None,
        )
        if response is None:
            return "retries_exhausted", pages
        if response["status_code"] != 200:
            return "refused", pages
        page = try_parse_json(response["body"], dict)
        if page is None:
            return "bad_body", pages
        pages.append(page)
        token = next_token(page)
        if token is None or token in seen_tokens:
            return "ok" if token is None else "repeated_token", pages
        seen_tokens.add(token)
    return "too_many_pages", pages


def get_page_chains(tables):
    return {
        key: walk(rows) for key, rows in groups(responses(tables), *FETCH_KEY).items()
    }


def extract_page_records(pages):
    return [
        record for page in pages for _, record in enumerate_objects(page.get("records"))
    ]


def get_complete_fetches(tables):
    return {
        key: extract_page_records(pages)
        for key, (outcome, pages) in get_page_chains(tables).items()
        if outcome == "ok"
    }


def pagination_audit(tables):
    for key, (outcome, pages) in get_page_chains(tables).items():
        yield dict(
            zip(FETCH_KEY, key, strict=True),
            outcome=outcome,
            pages=len(pages),
            records=len(extract_page_records(pages)),
        )


def paged_source(tables):
    for key, (outcome, pages) in get_page_chains(tables).items():
        for page_no, page in enumerate(pages if outcome == "ok" else [], 1):
            for pos, record in enumerate_objects(page.get("records")):
                key_fields = dict(zip(FETCH_KEY, key, strict=True))
                yield dict(
                    key_fields,
                    page_no=page_no,
                    pos=pos,
                    record_id=record_id(key[1], record),
                    record_json=record,
                )


def unnest_pages(tables):
    for row in responses(tables):
        page = (row["status_code"] == 200 and try_parse_json(row["body"], dict)) or {}
        for pos, record in enumerate_objects(page.get("records")):
            yield {
                **select_fields(row, "response_id", "request_id", "endpoint"),
                "pos": pos,
                "record_id": record_id(row["endpoint"], record),
                "record_json": record,
                "next_token": next_token(page),
                "last_page": next_token(page) is None,
            }


def retry_waits(tables):
    for (request_id, endpoint), rows in groups(
        responses(tables), "request_id", "endpoint"
    ).items():
        totals = Counter(
            page_requests=0,
            attempts=0,
            rate_limited=0,
            server_errors=0,
            gave_up=0,
            wait_seconds=0,
        )
        for page_responses in groups(rows, "window_start", "page_token").values():
            totals["page_requests"] += 1
            for attempt, response in enumerate(page_responses[:7]):
                totals["attempts"] += 1
                if not is_retryable(response):
                    break
                is_rate_limited = response["status_code"] == 429
                totals["rate_limited" if is_rate_limited else "server_errors"] += 1
                use_retry_after = is_rate_limited and re.fullmatch(
                    r"[0-9]+(\.[0-9]+)?", response["retry_after"] or ""
                )
                totals["wait_seconds"] += (
                    float(response["retry_after"])
                    if use_retry_after
                    else min(2**attempt, 60)
                )
            else:
                totals["gave_up"] += 1
        yield {"request_id": request_id, "endpoint": endpoint, **totals}


def resolve(request):
    def get_option(name, default):
        return default if request[name] is None else request[name]

    is_backfill = request["command"] == "backfill"
    end = (
        parse_timestamp(request["until_text"])
        if is_backfill and request["until_text"]
        else request["requested_at"]
    )
    try:
        if request["since_text"]:
            start = parse_timestamp(request["since_text"])
        else:
            start = end and end - (
                get_option("days_back", 30) * DAY
                if is_backfill
                else get_option("since_hours", 48) * HOUR
            )
    except OverflowError:
        start = None
    error = None
    if request["command"] not in ("pull", "pull_and_build", "backfill"):
        error = "bad_command"
    elif start is None or end is None:
        error = "bad_time"
    elif start >= end:
        error = "empty_range"
    elif is_backfill and get_option("chunk_hours", 24) <= 0:
        error = "bad_chunk"
    start, end = (None, None) if error else (start, end)
    page_size = max(1, min(get_option("page_limit", 25), 25))
    return {
        **request,
        "range_start": start,
        "range_end": end,
        "page_size": page_size,
        "error": error,
    }


def requests(tables, *commands):
    sorted_requests = sorted(
        tables["load_requests"],
        key=lambda row: (row["requested_at"], row["request_id"]),
    )
    return [
        resolve(row)
        for row in sorted_requests
        if not commands or row["command"] in commands
    ]


def resolve_ranges(tables):
    columns = (
        "request_id",
        "user_id",
        "range_start",
        "range_end",
        "page_size",
        "error",
    )
    return [select_fields(row, *columns) for row in requests(tables)]


def split_time_range(start, end, hours):
    windows = []
    while start < end:
        window_end = end if (end - start) / HOUR <= hours else start + hours * HOUR
        windows.append((start, window_end))
        start = window_end
    return windows


def get_request_windows(request):
    return (
        []
        if request["error"]
        else split_time_range(
            request["range_start"], request["range_end"], request["chunk_hours"] or 24
        )
    )


def split_windows(tables):
    for request in requests(tables, "backfill"):
        windows = get_request_windows(request)
        for window_index, (start, end) in enumerate(windows, 1):
            request_fields = select_fields(request, "request_id", "user_id")
            yield dict(
                request_fields,
                window_index=window_index,
                window_start=start,
                window_end=end,
                windows_total=len(windows),
            )


def load_failures(tables):
    responses_by_fetch = groups(responses(tables), *FETCH_KEY)
    for request in requests(tables):
        if request["error"]:
            continue
        window_starts = (
            [s for s, _ in get_request_windows(request)]
            if request["command"] == "backfill"
            else [request["range_start"]]
        )
        fetch_keys = (
            (request["request_id"], endpoint, start)
            for start in window_starts
            for endpoint in ENDPOINTS
        )
        if key := next(
            (key for key in fetch_keys if walk(responses_by_fetch[key])[0] != "ok"),
            None,
        ):
            outcome, pages = walk(responses_by_fetch[key])
            requested_tokens = [
                None,
                *map(
                    next_token,
                    (
                        pages[:-1]
                        if outcome in ("repeated_token", "too_many_pages")
                        else pages
                    ),
                ),
            ]
            attempts = [
                row
                for row in responses_by_fetch[key]
                if row["page_token"] == requested_tokens[-1]
            ][:7]
            last_response = {}
            if outcome in ("refused", "retries_exhausted"):
                last_response = next(
                    (row for row in attempts if not is_retryable(row)), attempts[-1]
                )
            yield {
                **dict(
                    zip(FETCH_KEY, key, strict=True),
                    **select_fields(request, "user_id", "command"),
                    outcome=outcome,
                ),
                **dict(
                    page_no=len(requested_tokens),
                    page_token=requested_tokens[-1],
                    error=...,
                ),
                **dict(
                    status_code=last_response.get("status_code"),
                    service_text=last_response.get("body"),
                ),
            }


def fetch_window(fetches, request, start):
    """Return one snapshot per endpoint for a window, or None if any of the four fetches failed."""
    keys = [(request["request_id"], endpoint, start) for endpoint in ENDPOINTS]
    if not all(key in fetches for key in keys):
        return None
    common_fields = {
        "user_id": request["user_id"],
        "file_name": None,
        "landed_at": request["requested_at"],
    }
    return [
        {**common_fields, "endpoint": key[1], "elements": fetches[key]} for key in keys
    ]


def get_successful_pulls(tables, *commands):
    fetches = get_complete_fetches(tables)
    pulls = [
        (row, fetch_window(fetches, row, row["range_start"]))
        for row in requests(tables, *commands)
    ]
    return [(request, files) for request, files in pulls if files]


def pull_ingest(tables):
    store = build_initial_store(tables)
    for request, files in get_successful_pulls(tables, "pull", "pull_and_build"):
        merge(
            store,
            [
                {**row, "request_id": request["request_id"]}
                for row in build_envelopes(files)
            ],
        )
    return [select_fields(row, *STORED_COLUMNS, "request_id") for row in store.values()]


def pull_and_build(tables):
    latest_files_by_user = {
        request["user_id"]: files
        for request, files in get_successful_pulls(tables, "pull_and_build")
    }
    return [
        row
        for files in latest_files_by_user.values()
        for row in daily_from_files(files)
    ]


def pull_to_weekly_report(tables):
    return report(daily_from_stored(pull_ingest(tables)))


def simulate_backfills(tables):
    """Yield (request, outcome, attempted windows) per backfill. Each window is (start, end, snapshots or None)."""
    fetches = get_complete_fetches(tables)
    for request in requests(tables, "backfill"):
        attempted_windows, counts = [], Counter()
        for start, end in get_request_windows(request):
            files = fetch_window(fetches, request, start)
            attempted_windows.append((start, end, files))
            if files is None:
                break
            files[3]["elements"] = [
                w
                for w in files[3]["elements"]
                if start <= (parse_timestamp(w.get("start")) or end) < end
            ]
            counts.update(
                {
                    f"{file['endpoint']}_records": len(file["elements"])
                    for file in files
                },
                windows_ok=1,
            )
            counts["empty_fetches"] += sum(
                not file["elements"] and end - start > 6 * HOUR for file in files[:2]
            )
        failed = len(attempted_windows) > counts["windows_ok"]
        status = (
            "fetch_failed"
            if failed
            else "empty_windows" if counts["empty_fetches"] else "ok"
        )
        outcome = {
            **select_fields(request, "request_id", "user_id"),
            "status": "bad_request" if request["error"] else status,
            "windows_total": len(get_request_windows(request)),
            "failed_window": len(attempted_windows) if failed else None,
            **select_fields(
                counts,
                "windows_ok",
                "empty_fetches",
                *(f"{endpoint}_records" for endpoint in ENDPOINTS),
            ),
        }
        yield request, outcome, attempted_windows


def backfill(tables):
    return [outcome for _, outcome, _ in simulate_backfills(tables)]


def log_fetch_windows(tables):
    """Yield a fetch log row for each attempted backfill window and endpoint.

    The exact text of ``raw_path`` and ``error`` is unspecified, so non-null values use the placeholder ``...``.
    """
    for request, _, attempted_windows in simulate_backfills(tables):
        for start, end, files in attempted_windows:
            for index, endpoint in enumerate(ENDPOINTS):
                yield {
                    **select_fields(request, "request_id", "user_id"),
                    "endpoint": endpoint,
                    "window_start": start,
                    "window_end": end,
                    "status_code": 200 if files else 0,
                    "ok": bool(files),
                    "record_count": len(files[index]["elements"]) if files else 0,
                    "raw_path": ... if files else None,
                    "error": None if files else ...,
                }


def backfill_and_rebuild(tables):
    snapshots_by_user = groups(parse_snapshots(tables), "user_id")
    eligible_runs = [
        run
        for run in simulate_backfills(tables)
        if run[0]["build_daily"] and run[1]["status"] == "ok"
    ]
    for user_id, (request, _, attempted_windows) in {
        run[0]["user_id"]: run for run in eligible_runs
    }.items():
        files = snapshots_by_user[user_id] + [
            file for _, _, window_files in attempted_windows for file in window_files
        ]
        yield from daily_from_files(
            files, (request["range_start"], request["range_end"])
        )


def persist_batch(tables):
    user_by_request = {
        request["request_id"]: request["user_id"] for request in tables["load_requests"]
    }
    fetches = get_complete_fetches(tables)
    stored_keys = set(build_initial_store(tables))
    for key in groups(responses(tables), *FETCH_KEY):
        if key[0] in user_by_request:
            record_ids = {
                record_id(key[1], record) for record in fetches.get(key, [])
            } - {None}
            new_keys = {
                (user_by_request[key[0]], key[1], record_id) for record_id in record_ids
            } - stored_keys
            stored_keys |= new_keys
            yield {
                **dict(zip(FETCH_KEY, key, strict=True)),
                "user_id": user_by_request[key[0]],
                "ok": key in fetches,
                "status_code": 200 if key in fetches else 0,
                "record_count": len(fetches.get(key, [])),
                "inserted": len(new_keys),
            }

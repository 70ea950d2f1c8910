"""Small adversarial input tables that are far dirtier than production data.

All data is synthetic, including the corrupted JSON, CSV and timestamp strings. IDs and timestamps
are drawn from small pools so that ties and key collisions are common.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.brute_force import loads
from tests.brute_force.basics import DAY, ENDPOINTS, HOUR, ENDPOINT_TABLES
from vitalspark import schemas

USERS = (1, 1, 1, 2, 3, 4, 5, -6)
IDS = (
    "7",
    "8",
    "9",
    "10",
    "11",
    "12",
    "a",
    "A",
    " a",
    "",
    "7:a",
    "é",
    "\U0001f600",
    "\uff5e",
    "1" + "0" * 24,
)
INVALID_TIMESTAMPS = (
    None,
    "",
    "n/a",
    "2025",
    "2025-9-18",
    "2025-02-30",
    "0000-01-01",
    "2025-09-18Z",
    "2025-09-18T10:00",
    "2025-09-18T24:00:00",
    "2025-09-18T10:00:00 UTC",
    "2025-09-18T10:00:00+0100",
    "2025-09-18T10:00:00.1234567Z",
    "2025-09-18\n",
    "\t2025-09-18",
)
WRONG_TYPE_VALUES = (None, True, 7.0, 2.5, 3, "12.5", "true", [7], {"id": 7}, {}, "")
NON_RECORDS = (None, 7, "text", '{"id": "7"}', [{"id": "7"}], False)
EDGE_CASE_CSV_CELLS = (
    "",
    "--",
    "1d",
    "0x1p3",
    "1e999",
    "+.5",
    "5.",
    "-1E1",
    " 7.5 ",
    '"7.5"',
    '"7,5"',
    '"a ""b"", c"',
    "\t3",
)
START = datetime(2025, 9, 17, tzinfo=UTC)


class TableGenerator:
    """Generates rows for every input table from a single random seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.serial = count(1)

    def one_of(self, *options):
        return self.random.choice(options)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def user(self) -> int:
        return self.one_of(*USERS)

    def moment(self) -> datetime:
        return (
            START
            + self.random.randrange(36) * 6 * HOUR
            + self.one_of(0, 0, 0, 1500) * timedelta(microseconds=1)
        )

    def spell(self, timestamp: datetime) -> str:
        with_offset = timestamp.astimezone(
            timezone(self.one_of(-6, 5.5) * HOUR)
        ).isoformat()
        naive = timestamp.replace(tzinfo=None)
        return self.one_of(
            with_offset,
            f"{naive.isoformat()}Z",
            naive.isoformat(" "),
            f" {timestamp.isoformat()} ",
        )

    def time_text(self) -> str | None:
        if self.chance(0.15):
            return self.one_of(*INVALID_TIMESTAMPS)
        return (
            str(self.moment().date()) if self.chance(0.1) else self.spell(self.moment())
        )

    def value(self, name: str, data_type):
        if self.chance(0.12):
            return None
        if isinstance(data_type, StructType):
            return {
                field.name: self.value(field.name, field.dataType)
                for field in data_type
            }
        if name.endswith("id"):
            return self.one_of(*IDS)
        if name.endswith("_at"):
            return self.time_text()
        if name == "timezone_offset":
            return self.one_of(
                "-06:00", "+05:30", "-00:30", "+99:99", "Z", "-6:00", " +01:00"
            )
        generators = {
            "string": lambda: self.one_of("SCORED", "PENDING_SCORE"),
            "boolean": lambda: self.chance(0.4),
            "bigint": lambda: self.random.randrange(40) * 900_000,
            "double": lambda: self.random.randrange(-4, 400) / 4,
        }
        return generators[data_type.simpleString()]()

    def record(self, endpoint: str) -> dict:
        return {
            field.name: self.value(field.name, field.dataType)
            for field in schemas.RECORD_SCHEMAS[endpoint]
        }

    def not_finite(self, value):
        if isinstance(value, dict):
            return {key: self.not_finite(nested) for key, nested in value.items()}
        return (
            float(self.one_of("nan", "inf", "-inf"))
            if isinstance(value, float) and self.chance(0.06)
            else value
        )

    def record_table(self, endpoint: str) -> list[dict]:
        return [
            self.not_finite(
                dict(
                    self.record(endpoint),
                    seq=seq,
                    user_id=self.user(),
                    snapshot_at=self.moment(),
                )
            )
            for seq in self.random.sample(range(-1_500_000, 4_500_000, 20_000), 260)
        ]

    def mistyped(self, fields: dict) -> dict:
        result = {}
        for name, value in fields.items():
            if self.chance(0.04):
                result[name] = self.one_of(*WRONG_TYPE_VALUES)
            elif isinstance(value, dict):
                result[name] = self.mistyped(value)
            elif isinstance(value, str) and value.isdigit() and self.chance(0.5):
                result[name] = int(value)
            elif value is not None or self.chance(0.5):
                result[name] = value
        return result

    def json_record(self, endpoint: str, user_id: int):
        if self.chance(0.05):
            return self.one_of(*NON_RECORDS)
        record = {
            schemas.JSON_FIELD_NAMES.get(name, name): value
            for name, value in self.record(endpoint).items()
        }
        if "cycle_id" in record:
            self.apply_dialect(record, user_id)
        if self.chance(0.2):
            record["device"] = {
                "id": "nested",
                "updated_at": "2031-01-01",
                "note": '{"quoted": "Rücken\\"}',
            }
        if self.chance(0.2) and record["score"]:
            record["score"].update(
                {
                    "state": self.one_of(None, 1),
                    "a.b c": True,
                    "Strain": 1e21,
                    "deep": {"x": 1},
                }
            )
        return self.mistyped(record)

    def apply_dialect(self, record: dict, user_id: int) -> None:
        cycle_id = record.pop("cycle_id")
        user_aliases = {
            2: ["cycleId", "cycle"],
            3: ["cycle", "cycle.id"],
            7: ["cycle.id"],
            4: [],
            8: [],
            9: [],
            10: [],
        }
        if aliases := user_aliases.get(user_id, ["cycle_id"] * 9 + ["cycleId"]):
            name = self.one_of(*aliases)
            record[name] = (
                {"id": cycle_id} if name == "cycle" and self.chance(0.5) else cycle_id
            )
        if user_id == 8:
            record["date"] = self.time_text()
        if user_id in (9, 10):
            for name in ("start", "end", "created_at", "updated_at"):
                record.pop(name, None)
        if user_id == 9:
            record.update(created_at="n/a", timestamp=self.time_text())

    def json_records(self, endpoint: str, user_id: int) -> list:
        return [
            self.json_record(endpoint, user_id)
            for _ in range(self.one_of(0, 2, 3, 4, 4, 5, 5, 6, 6, 7))
        ]

    def dumps(self, value) -> str:
        return json.dumps(
            value, indent=self.one_of(None, None, 1), ensure_ascii=self.chance(0.5)
        )

    def corrupted(self, text: str) -> str | None:
        bad_endings = (
            f"{text} x",
            text + text,
            f"{text},{text}",
            f"{text}]",
            f"{text}}}",
            f"{text[:-1]},{text[-1]}",
        )
        return self.one_of(
            None,
            "",
            " ",
            "null",
            "7",
            '"[]"',
            "{}",
            "[]",
            text[:-1],
            text.replace('"', "'"),
            *bad_endings,
        )

    def snapshot_files(self) -> list[dict]:
        files = []
        for user_id in range(1, 19):
            for endpoint in ENDPOINTS[: 3 if user_id == 18 else 4]:
                names = [
                    f"{endpoint}_{date_str}.json"
                    for date_str in ("2025-11-01", "2025-11-02", "20251101", "")
                ]
                invalid_names = [
                    f"{endpoint.title()}_1.json",
                    *(
                        endpoint + suffix
                        for suffix in ("_1.json~", "s_1.json", ".json")
                    ),
                ]
                for name in [*names, self.one_of(*invalid_names)]:
                    body = self.dumps(self.json_records(endpoint, user_id))
                    if user_id > 11 and self.chance(0.2):
                        body = self.corrupted(body)
                    file = {
                        "user_id": user_id,
                        "file_name": name,
                        "landed_at": self.moment(),
                        "body": body,
                    }
                    files.append({"file_id": next(self.serial), **file})
        return [
            *files,
            {
                "file_id": 0,
                "user_id": 99,
                "file_name": "notes.txt",
                "landed_at": START,
                "body": None,
            },
        ]

    def raw_records(self) -> list[dict]:
        rows = []
        for _ in range(500):
            endpoint = self.one_of(*ENDPOINTS)
            payload = self.dumps(self.json_record(endpoint, 1))
            rows.append(
                {
                    "user_id": self.user(),
                    "endpoint": endpoint.title() if self.chance(0.03) else endpoint,
                    "record_id": self.one_of(*IDS),
                    "updated_at": None if self.chance(0.3) else self.moment(),
                    "ingested_at": START + self.one_of(0, 1) * DAY,
                    "payload_json": (
                        (self.corrupted(payload) or "") if self.chance(0.1) else payload
                    ),
                }
            )
        return self.with_copies(rows)

    def load_requests(self) -> list[dict]:
        def maybe_choose(*options):
            return self.one_of(*options) if self.chance(0.2) else None

        return [
            {
                "request_id": request_id,
                "user_id": self.random.randrange(1, 15),
                "command": maybe_choose("pull", "Pull", "backfill ")
                or self.one_of("pull_and_build", "backfill"),
                "requested_at": START + self.one_of(7, 8, 9) * DAY,
                "since_text": maybe_choose(
                    "",
                    " ",
                    "last week",
                    self.spell(self.moment()),
                    self.spell(self.moment()),
                ),
                "since_hours": maybe_choose(0, -1, 12, 72, 2**31 - 1),
                "days_back": maybe_choose(-(2**31), 2**31 - 1, 900_000, -1)
                or self.one_of(2, 5, 9),
                "until_text": maybe_choose("", "soon", self.spell(self.moment())),
                "chunk_hours": self.one_of(None, 0, 42, 100, 168, 168, 2**31 - 1),
                "page_limit": self.one_of(None, -1, 0, 10, 999),
                "build_daily": self.one_of(None, False, True, True, True),
            }
            for request_id in range(-3, 90)
        ]

    def page(self, endpoint: str, user_id: int, next_token: str | None) -> str | None:
        page = {
            "records": (
                self.one_of(*WRONG_TYPE_VALUES)
                if self.chance(0.02)
                else self.json_records(endpoint, user_id)
            )
        }
        if self.chance(0.5):
            page.update(
                nextToken=next_token,
                next_token="ignored" if next_token else self.one_of("", None, 5),
            )
        else:
            page.update(nextToken=self.one_of("", None, 5), next_token=next_token)
        return (
            self.corrupted(self.dumps(page)) if self.chance(0.01) else self.dumps(page)
        )

    def chain(
        self, endpoint: str, user_id: int, num_pages: int, faults: bool = True
    ) -> list[dict]:
        tokens = [
            None,
            *(f"{self.one_of('p', 'P')}{n}" for n in range(1, num_pages)),
            None,
        ]
        if faults and num_pages > 1 and self.chance(0.03):
            tokens[-1] = tokens[1]
        rows = []
        for token, next_token in zip(tokens, tokens[1:], strict=False):
            responses = [
                (
                    200,
                    json.dumps(
                        {"records": [{"id": next_token}], "nextToken": next_token}
                    ),
                )
            ]
            if faults:
                retries = self.one_of(1, 1, 2, 3, 6, 7) if self.chance(0.06) else 0
                responses = [
                    (self.one_of(429, 429, 500, 599), "busy") for _ in range(retries)
                ]
                final_status = self.one_of(201, 401, 600) if self.chance(0.01) else 200
                num_final_responses = 0 if self.chance(0.01) else self.one_of(1, 1, 2)
                responses += [
                    (final_status, self.page(endpoint, user_id, next_token))
                    for _ in range(num_final_responses)
                ]
            for status, body in responses:
                retry_after = self.one_of(
                    None, "", "0", "2", "0.5", "120", "-1", "1e2", " 3", "soon", "1.2.3"
                )
                rows.append(
                    {
                        "page_token": token,
                        "status_code": status,
                        "body": body,
                        "retry_after": retry_after,
                    }
                )
        return rows

    def api_responses(self, requests: list[dict]) -> list[dict]:
        fetches = [
            (1000 + pages, "cycle", START, self.chain("cycle", 1, pages, faults=False))
            for pages in (200, 201)
        ]
        for request in map(loads.resolve, requests):
            window_starts = [request["range_start"] or START]
            if request["command"] == "backfill":
                window_starts = [
                    start for start, _ in loads.get_request_windows(request)
                ]
            for start in window_starts:
                for endpoint in ENDPOINTS:
                    rows = self.chain(
                        endpoint, request["user_id"], self.one_of(1, 1, 2, 3)
                    )
                    if rows and self.chance(0.1):
                        rows.append(
                            {**rows[-1], "page_token": self.one_of("", "stray")}
                        )
                    fetches.append((request["request_id"], endpoint, start, rows))
        self.random.shuffle(fetches)
        return self.with_copies(
            [
                dict(
                    zip(schemas.FETCH_KEY, key, strict=True),
                    response_id=next(self.serial),
                    received_at=START,
                    **row,
                )
                for *key, rows in fetches
                for row in rows
            ]
        )

    def run(self) -> dict:
        return {"user_id": self.user(), "run_id": f"run-{self.random.randrange(14)}"}

    def fetch_log(self) -> list[dict]:
        rows = []
        for _ in range(160):
            start = START + self.random.randrange(30) * DAY / self.one_of(1, 1, 4)
            end = start + self.one_of(-1, 0, 6, 7, 24, 24, 70) * HOUR
            window = {**self.run(), "window_start": start, "window_end": end}
            for endpoint in self.random.sample(
                [*ENDPOINTS, "other"], self.one_of(2, 5, 5)
            ):
                ok = self.chance(0.9)
                file_name = (
                    f"{endpoint}_2025-11-{self.random.randrange(1, 20):02d}.json"
                )
                outcome = {
                    "ok": ok,
                    "status_code": 200 * ok,
                    "error": self.one_of(None, "", "timeout", "Refused"),
                }
                path = self.one_of(None, "", file_name, f"a/b/{file_name}")
                output = {"record_count": self.one_of(0, 0, 4, 5), "raw_path": path}
                rows.append(
                    {
                        **window,
                        "endpoint": endpoint,
                        "fetched_at": self.moment(),
                        **outcome,
                        **output,
                    }
                )
        return self.with_copies(rows)

    def run_events(self) -> list[dict]:
        rows = []
        for _ in range(300):
            params = {
                "cmd": self.one_of(
                    "pull", "backfill", "backfill", "backfill", "unknown", ""
                ),
                "range_start": self.one_of(self.spell(START), self.time_text()),
                "range_end": self.time_text(),
                "chunk_hours": self.one_of(24, 24, 24, 7, 0, -1, "24", 24.5, 2**62),
            }
            params_json = self.dumps(self.mistyped(params))
            rows.append(
                {
                    "event_id": next(self.serial),
                    **self.run(),
                    "phase": self.one_of(
                        "start", "start", "finish", "finish", "finish", "Start"
                    ),
                    "logged_at": self.moment(),
                    "ok": self.one_of(True, True, False, None),
                    "params_json": (
                        self.corrupted(params_json)
                        if self.chance(0.15)
                        else params_json
                    ),
                }
            )
        return self.with_copies(rows)

    def days(self, user_id: int) -> list[dict]:
        metric_ranges = {
            "resting_hr": (50, 60),
            "sleep_asleep_hours_est": (5, 9),
            "cycle_strain": (10, 17),
        }
        num_days = self.one_of(1, 2, 12, 60, 140)
        rows = []
        for offset in sorted(
            self.random.sample(range(num_days + num_days // 4), num_days)
        ):
            row = {"user_id": user_id, "date": date(2024, 11, 20) + offset * DAY}
            for name in schemas.PUBLISHED_DAILY.names[2:]:
                low, high = metric_ranges.get(name, (20, 100))
                row[name] = (
                    None
                    if self.chance(0.1)
                    else self.random.randrange(low * 4, high * 4) / 4
                )
            row["workout_count"] = self.one_of(None, 0, 2)
            if self.chance(0.05):
                row["hrv_rmssd_milli"] = self.one_of(300.0, 1000.0, 9000.0)
            overrides = {
                1: {"hrv_rmssd_milli": 0.0, "cycle_strain": 0.0},
                2: {"recovery_score": None, "resting_hr": None},
            }
            rows.append(self.not_finite({**row, **overrides.get(user_id % 8, {})}))
        return rows

    def daily_file(self, user_id: int) -> dict:
        columns = [
            *schemas.PUBLISHED_DAILY.names[1:],
            "note",
            "Date",
            "workout_max_hr_max",
        ]
        header = self.random.sample(columns, len(columns) - self.one_of(0, 0, 3))
        lines = [",".join(f'"{name}"' if self.chance(0.1) else name for name in header)]
        rows = self.with_copies(self.days(user_id))
        for row in rows:
            cells = [
                (
                    self.one_of(*EDGE_CASE_CSV_CELLS)
                    if self.chance(0.06)
                    else str(row.get(name))
                )
                for name in header
            ]
            lines.append(
                ",".join(cells[: self.one_of(0, 3)] if self.chance(0.05) else cells)
            )
        body = self.one_of("\n", "\r\n").join(lines) + self.one_of("", "\n")
        return {
            "user_id": user_id,
            "written_at": START,
            "body": {0: "", 1: lines[0]}.get(user_id, body),
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.sample(rows, len(rows) // 10)
        return self.random.sample(rows, len(rows))

    def tables(self) -> dict[str, list[dict]]:
        records = {
            table: self.record_table(endpoint)
            for endpoint, table in ENDPOINT_TABLES.items()
        }
        for row in records["recoveries"] + records["sleeps"]:
            invalid_columns = {
                2: ["created_at"],
                3: ["start_at"],
                4: ["start_at", "end_at", "created_at"],
            }
            row.update(
                {
                    name: "n/a"
                    for name in invalid_columns.get(row["user_id"], [])
                    if name in row
                }
            )
        requests = self.load_requests()
        return {
            **records,
            "snapshot_files": self.snapshot_files(),
            "raw_records": self.raw_records(),
            "load_requests": requests,
            "api_responses": self.api_responses(requests),
            "fetch_log": self.fetch_log(),
            "run_events": self.run_events(),
            "daily_history": [
                row for user_id in range(24) for row in self.days(user_id)
            ],
            "daily_files": [self.daily_file(user_id) for user_id in range(16)],
        }


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet; tables missing from ``tables`` are written empty."""
    for name, schema in schemas.INPUT_TABLES.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_tables(data_dir: str) -> dict[str, list[dict]]:
    """Read all input tables from ``data_dir`` as lists of dicts."""
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in schemas.INPUT_TABLES
    }

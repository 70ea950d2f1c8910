"""Landed records and the daily table."""

import re
from datetime import UTC, datetime, timedelta

from tests.brute_force.basics import (
    HOUR,
    ENDPOINT_TABLES,
    day,
    get_nested,
    first_non_null,
    groups,
    as_id_string,
    parse_timestamp,
    drop_nulls,
    nulls_first_key,
    mean,
    as_finite_float,
    select_fields,
    record_id,
    filter_by_type,
    as_integer,
)

RECOVERY_FIELDS = {
    "recovery_score": "recovery_score",
    "hrv_rmssd_milli": "hrv_rmssd_milli",
    "resting_hr": "resting_heart_rate",
    "spo2_pct": "spo2_percentage",
    "skin_temp_c": "skin_temp_celsius",
}
SLEEP_FIELDS = {
    "sleep_perf_pct": "sleep_performance_percentage",
    "sleep_eff_pct": "sleep_efficiency_percentage",
    "sleep_consistency_pct": "sleep_consistency_percentage",
    "resp_rate": "respiratory_rate",
}
CYCLE_FIELDS = {
    "cycle_strain": "strain",
    "cycle_kilojoule": "kilojoule",
    "cycle_avg_hr": "average_heart_rate",
    "cycle_max_hr": "max_heart_rate",
}
SLEEP_STAGES = ("in_bed", "awake", "light_sleep", "slow_wave_sleep", "rem_sleep")


def get_landed_records(tables):
    """The rows of the record tables, with the field names of JSON records."""
    return [
        {
            **row,
            "endpoint": endpoint,
            "start": row.get("start_at"),
            "end": row.get("end_at"),
        }
        for endpoint, table in ENDPOINT_TABLES.items()
        for row in tables[table]
    ]


def current(rows):
    keyed = [{**row, "record_id": record_id(row["endpoint"], row)} for row in rows]
    kept = []
    for (_, _, key), copies in groups(
        keyed, "user_id", "endpoint", "record_id"
    ).items():
        if key is None:
            kept += [{**copy, "copies": 1} for copy in copies]
        else:
            newest = max(
                copies,
                key=lambda copy: nulls_first_key(
                    parse_timestamp(copy.get("updated_at")), copy["seq"]
                ),
            )
            kept.append({**newest, "copies": len(copies)})
    return kept


def of(rows, endpoint):
    return [row for row in rows if row["endpoint"] == endpoint]


def per_user(tables):
    return groups(current(get_landed_records(tables)), "user_id").values()


def extract_scores(record, names):
    return {
        name: as_finite_float(get_nested(record, "score", field))
        for name, field in names.items()
    }


def get_stage_millis(sleep, stage):
    return as_integer(
        get_nested(sleep, "score", "stage_summary", f"total_{stage}_time_milli")
    )


def get_stage_hours(sleep, stage):
    millis = get_stage_millis(sleep, stage)
    return None if millis is None else millis / 3_600_000


def extract_sleep_scores(sleep):
    in_bed = get_stage_hours(sleep, "in_bed")
    awake = get_stage_hours(sleep, "awake")
    asleep = None if None in (in_bed, awake) else in_bed - awake
    return {**extract_scores(sleep, SLEEP_FIELDS), "sleep_asleep_hours_est": asleep}


def rank(record):
    if record["endpoint"] == "recovery":
        return nulls_first_key(parse_timestamp(record.get("created_at")), record["seq"])
    kind = {False: 2, True: 1, None: 0}[filter_by_type(record.get("nap"), bool)]
    return nulls_first_key(kind, parse_timestamp(record.get("start")), record["seq"])


def matches(cycle, candidates):
    """The recoveries or sleeps of a cycle, best first. Those with ``by_date`` match on that instead."""
    key = as_id_string(cycle.get("id"))
    date = day(cycle.get("start"))

    def belongs(record):
        if "by_date" in record:
            return date is not None and record["by_date"] == date
        return key is not None and as_id_string(record.get("cycle_id")) == key

    return sorted(filter(belongs, candidates), key=rank, reverse=True)


def find_best_match(cycle, candidates):
    return next(iter(matches(cycle, candidates)), {})


def minutes(workout):
    if as_integer(workout.get("duration_milli")) is not None:
        return workout["duration_milli"] / 60_000
    start = parse_timestamp(workout.get("start"))
    end = parse_timestamp(workout.get("end"))
    return (end - start) / timedelta(minutes=1) if start and end else 0.0


def get_workout_metric(workout, name):
    return first_non_null(
        [
            as_finite_float(workout.get(name)),
            as_finite_float(get_nested(workout, "score", name)),
        ]
    )


def aggregate_workouts(workouts):
    return {
        "workout_count": len(workouts),
        "workout_minutes": sum(map(minutes, workouts)),
        "workout_strain_sum": sum(
            drop_nulls(get_workout_metric(workout, "strain") for workout in workouts)
        ),
        "workout_kj_sum": sum(
            drop_nulls(get_workout_metric(workout, "kilojoule") for workout in workouts)
        ),
    }


def aggregate_heart_rates(workouts):
    rates = [extract_scores(workout, CYCLE_FIELDS) for workout in workouts]
    return {
        "workout_avg_hr_mean": mean(rate["cycle_avg_hr"] for rate in rates),
        "workout_max_hr_max": max(
            drop_nulls(rate["cycle_max_hr"] for rate in rates), default=None
        ),
    }


def group_records_by_day(records):
    """Per day of current records: its first values, its calibration flag and its workouts.

    A record with ``on_date`` counts on that date.
    """

    def turn(cycle):
        return (
            parse_timestamp(cycle["start"]),
            as_id_string(cycle.get("id")) is None,
            as_id_string(cycle.get("id")),
            cycle["seq"],
        )

    for user, own in groups(records, "user_id").items():
        recoveries, sleeps = of(own, "recovery"), of(own, "sleep")
        dated = [{"on_date": day(row.get("start")), **row} for row in own]
        for date, rows in groups(dated, "on_date").items():
            if date is None or not of(rows, "cycle"):
                continue
            matched = [
                (c, find_best_match(c, recoveries), find_best_match(c, sleeps))
                for c in sorted(of(rows, "cycle"), key=turn)
            ]
            wide = [
                {
                    **extract_scores(r, RECOVERY_FIELDS),
                    **extract_sleep_scores(s),
                    **extract_scores(c, CYCLE_FIELDS),
                }
                for c, r, s in matched
            ]
            firsts = {
                name: first_non_null(row[name] for row in wide) for name in wide[0]
            }
            calibrating = first_non_null(
                get_nested(recovery, "score", "user_calibrating")
                for _, recovery, _ in matched
            )
            yield {"user_id": user, "date": date, **firsts}, calibrating, of(
                rows, "workout"
            )


def build_daily_table(records):
    return [
        {**firsts, **aggregate_workouts(workouts)}
        for firsts, _, workouts in group_records_by_day(records)
    ]


def collapse_daily(tables):
    return [
        dict(firsts, score_user_calibrating=flag)
        for firsts, flag, _ in group_records_by_day(current(get_landed_records(tables)))
    ]


def join_workouts(tables):
    for firsts, flag, workouts in group_records_by_day(
        current(get_landed_records(tables))
    ):
        yield dict(
            firsts,
            score_user_calibrating=flag,
            **aggregate_workouts(workouts),
            **aggregate_heart_rates(workouts),
        )


def daily_from_records(tables):
    return build_daily_table(current(get_landed_records(tables)))


def in_range(tables):
    def inside(row):
        moment = parse_timestamp(
            row["created_at" if row["endpoint"] == "recovery" else "start"]
        )
        return moment and parse_timestamp("2025-07-01") <= moment < parse_timestamp(
            "2025-09-25"
        )

    return list(filter(inside, current(get_landed_records(tables))))


def daily_rebuild_range(tables):
    return build_daily_table(in_range(tables))


def filter_time_range(tables):
    for row in in_range(tables):
        times = {
            name: parse_timestamp(row.get(name)) for name in ("start_at", "created_at")
        }
        yield {**select_fields(row, "endpoint", "seq", "user_id", "record_id"), **times}


def extract_sleep_details(sleep):
    return {
        **extract_sleep_scores(sleep),
        "sleep_needed_baseline_milli": get_nested(
            sleep, "score", "sleep_needed", "baseline_milli"
        ),
        "sleep_needed_from_strain_milli": get_nested(
            sleep, "score", "sleep_needed", "from_strain_milli"
        ),
        **{
            f"stage_total_{stage}_time_hours": get_stage_hours(sleep, stage)
            for stage in SLEEP_STAGES
        },
    }


def project_metrics(tables):
    for row in current(get_landed_records(tables)):
        cycle, recovery, sleep, workout = (
            row if row["endpoint"] == endpoint else {} for endpoint in ENDPOINT_TABLES
        )
        yield {
            **select_fields(
                row, "user_id", "endpoint", "record_id", "seq", "score_state"
            ),
            **{name: row.get(name) for name in ("timezone_offset", "nap")},
            **{
                name: parse_timestamp(row.get(name))
                for name in ("start_at", "end_at", "created_at", "updated_at")
            },
            "cycle_id": cycle["id"] if cycle else row.get("cycle_id"),
            "date": day(row["start"]),
            **extract_scores(cycle, CYCLE_FIELDS),
            **extract_scores(recovery, RECOVERY_FIELDS),
            "score_user_calibrating": get_nested(recovery, "score", "user_calibrating"),
            **extract_sleep_details(sleep),
            "workout_minutes": minutes(workout) if workout else None,
            "workout_strain": get_workout_metric(workout, "strain"),
            "workout_kj": get_workout_metric(workout, "kilojoule"),
            **extract_scores(
                workout,
                {
                    "workout_avg_hr": "average_heart_rate",
                    "workout_max_hr": "max_heart_rate",
                },
            ),
        }


def daily_restatements(tables):
    cut = datetime(2025, 9, 20, tzinfo=UTC)
    rows = get_landed_records(tables)
    old = groups(
        build_daily_table(current(row for row in rows if row["snapshot_at"] < cut)),
        "user_id",
        "date",
    )
    new = groups(build_daily_table(current(rows)), "user_id", "date")
    metrics = (
        *list(RECOVERY_FIELDS)[:3],
        "sleep_asleep_hours_est",
        "cycle_strain",
        "workout_count",
    )
    for key in {key for key in (*old, *new) if key[1] < cut.date()}:
        change = (
            "day_added"
            if key not in old
            else "day_removed" if key not in new else "revised"
        )
        for metric in metrics:
            before, after = (
                table[key][0][metric] if key in table else None for table in (old, new)
            )
            if (before is None) != (after is None) or (
                before is not None and abs(before - after) > 1e-9
            ):
                yield dict(
                    user_id=key[0],
                    date=key[1],
                    metric=metric,
                    old_value=before,
                    new_value=after,
                    change=change,
                )


def spine(cycle):
    return {
        "cycle_seq": cycle["seq"],
        "user_id": cycle["user_id"],
        "cycle_id": cycle["id"],
        "date": day(cycle["start"]),
        "cycle_start": parse_timestamp(cycle["start"]),
        "cycle_end": parse_timestamp(cycle["end"]),
        "timezone_offset": cycle["timezone_offset"],
        "cycle_score_state": cycle["score_state"],
        **extract_scores(cycle, CYCLE_FIELDS),
    }


def cycle_spine(tables):
    return map(spine, of(current(get_landed_records(tables)), "cycle"))


def cycle_wide(tables):
    for own in per_user(tables):
        for cycle in of(own, "cycle"):
            recovery = find_best_match(cycle, of(own, "recovery"))
            sleep = find_best_match(cycle, of(own, "sleep"))
            yield {
                **spine(cycle),
                **extract_scores(recovery, RECOVERY_FIELDS),
                "score_user_calibrating": get_nested(
                    recovery, "score", "user_calibrating"
                ),
                "sleep_start": parse_timestamp(sleep.get("start")),
                "sleep_end": parse_timestamp(sleep.get("end")),
                "nap": sleep.get("nap"),
                "sleep_score_state": sleep.get("score_state"),
                **extract_sleep_details(sleep),
            }


def join_sleep_by_cycle(tables):
    shown = (
        "cycle_seq",
        "user_id",
        "cycle_id",
        "date",
        "sleep_start",
        "nap",
        *SLEEP_FIELDS,
        "sleep_asleep_hours_est",
    )
    return [select_fields(row, *shown) for row in cycle_wide(tables)]


def shown_recovery(recovery):
    return {
        "recovery_seq": recovery.get("seq"),
        **extract_scores(recovery, RECOVERY_FIELDS),
    }


def shown_sleep(sleep):
    start = parse_timestamp(sleep.get("start"))
    return {
        "sleep_seq": sleep.get("seq"),
        "sleep_start": start,
        "nap": sleep.get("nap"),
        **extract_sleep_scores(sleep),
    }


def get_best_record_per_cycle(tables, endpoint):
    keyed = [
        row
        for row in of(current(get_landed_records(tables)), endpoint)
        if row["cycle_id"] is not None
    ]
    return [
        max(rivals, key=rank)
        for rivals in groups(keyed, "user_id", "cycle_id").values()
    ]


def latest_recovery(tables):
    for row in get_best_record_per_cycle(tables, "recovery"):
        yield {
            **select_fields(row, "user_id", "cycle_id"),
            "created_at": parse_timestamp(row["created_at"]),
            **shown_recovery(row),
        }


def main_sleep(tables):
    return [
        {**select_fields(row, "user_id", "cycle_id"), **shown_sleep(row)}
        for row in get_best_record_per_cycle(tables, "sleep")
    ]


def join_recovery_by_cycle(tables):
    for own in per_user(tables):
        for cycle in of(own, "cycle"):
            head = select_fields(
                spine(cycle), "cycle_seq", "user_id", "cycle_id", "date"
            )
            for place, recovery in list(
                enumerate(matches(cycle, of(own, "recovery")), 1)
            ) or [(0, {})]:
                yield {**head, "recovery_rank": place, **shown_recovery(recovery)}


def join_by_date(tables, endpoint, fields, shown):
    for own in per_user(tables):
        field = next(
            (
                name
                for name in fields
                if any(parse_timestamp(row[name]) for row in of(own, endpoint))
            ),
            fields[0],
        )
        dated = [{**row, "by_date": day(row[field])} for row in of(own, endpoint)]
        for cycle in of(own, "cycle"):
            yield {
                **select_fields(spine(cycle), "cycle_seq", "user_id", "date"),
                **shown(find_best_match(cycle, dated)),
            }


def join_recovery_by_date(tables):
    return join_by_date(
        tables, "recovery", ["created_at", "updated_at"], shown_recovery
    )


def join_sleep_by_date(tables):
    return join_by_date(
        tables, "sleep", ["start", "end", "created_at", "updated_at"], shown_sleep
    )


def add_start_dates(rows):
    return [
        {**row, "date": day(row["start"]), "at": parse_timestamp(row["start"])}
        for row in rows
        if day(row["start"])
    ]


def workout_daily(tables):
    workouts = add_start_dates(of(current(get_landed_records(tables)), "workout"))
    for (user, date), rows in groups(workouts, "user_id", "date").items():
        yield {
            "user_id": user,
            "date": date,
            **aggregate_workouts(rows),
            **aggregate_heart_rates(rows),
        }


def first_row_per_key(tables):
    for rows in groups(
        add_start_dates(of(get_landed_records(tables), "cycle")), "user_id", "date"
    ).values():
        row = min(rows, key=lambda candidate: candidate["seq"])
        shown = select_fields(
            row, "user_id", "date", "seq", "id", "snapshot_at", "score_state"
        )
        yield {
            **shown,
            "cycle_strain": extract_scores(row, CYCLE_FIELDS)["cycle_strain"],
            "rows_seen": len(rows),
        }


def orphan_records(tables):
    for own in per_user(tables):
        cycles = add_start_dates(of(own, "cycle"))
        ids = {cycle["id"] for cycle in cycles}
        dates = {cycle["date"] for cycle in cycles}
        for row in own:
            if row["endpoint"] in ("recovery", "sleep"):
                key = row["cycle_id"]
                reason = (
                    "no_cycle_key"
                    if key is None
                    else None if key in ids else "no_cycle"
                )
            else:
                date = day(row["start"])
                reason = (
                    "no_start"
                    if date is None
                    else None if date in dates else "no_cycle_on_date"
                )
            if reason:
                yield {
                    **select_fields(row, "endpoint", "seq", "user_id"),
                    "reason": reason,
                }


def find_preceding_cycle(workout, cycles):
    earlier = [cycle for cycle in cycles if cycle["at"] <= workout["at"]]
    return max(earlier, key=lambda cycle: (cycle["at"], cycle["seq"]), default={})


def workouts_by_cycle(tables):
    for own in per_user(tables):
        cycles = add_start_dates(of(own, "cycle"))
        for workout in add_start_dates(of(own, "workout")):
            cycle = find_preceding_cycle(workout, cycles)
            if (
                parse_timestamp(cycle.get("end"))
                and parse_timestamp(cycle["end"]) <= workout["at"]
            ):
                cycle = {}
            yield {
                "workout_seq": workout["seq"],
                "user_id": workout["user_id"],
                "workout_date": workout["date"],
                "cycle_seq": cycle.get("seq"),
                "cycle_id": cycle.get("id"),
                "cycle_date": cycle.get("date"),
                "hours_into_cycle": (
                    (workout["at"] - cycle["at"]) / HOUR if cycle else None
                ),
            }


def daily_local_dates(tables):
    def offset(cycle):
        match = re.fullmatch(
            r"([+-])([0-9]{2}):([0-9]{2})", cycle.get("timezone_offset") or ""
        )
        return (
            int(match[1] + "1") * timedelta(hours=int(match[2]), minutes=int(match[3]))
            if match
            else timedelta()
        )

    records = []
    for own in per_user(tables):
        cycles = add_start_dates(of(own, "cycle"))
        records += of(own, "recovery") + of(own, "sleep")
        records += [
            {**cycle, "on_date": (cycle["at"] + offset(cycle)).date()}
            for cycle in cycles
        ]
        for workout in add_start_dates(of(own, "workout")):
            records.append(
                {
                    **workout,
                    "on_date": (
                        workout["at"] + offset(find_preceding_cycle(workout, cycles))
                    ).date(),
                }
            )
    return build_daily_table(records)


def normalize_timestamps(tables):
    for row in tables["sleeps"]:
        moment = parse_timestamp(row["start_at"])
        yield {
            "seq": row["seq"],
            "start_utc": moment,
            "date": moment and moment.date(),
            "iso_text": moment and moment.isoformat(),
            "file_stamp": moment and moment.strftime("%Y-%m-%dT%H-%M-%SZ"),
        }


def assign_windows(tables):
    start = parse_timestamp("2025-06-01T06:00:00Z")
    end = parse_timestamp("2025-09-30T12:00:00Z")
    for user, workouts in groups(
        of(current(get_landed_records(tables)), "workout"), "user_id"
    ).items():
        starts = drop_nulls(parse_timestamp(workout["start"]) for workout in workouts)
        for index in range(122):
            low = start + index * 24 * HOUR
            high = min(low + 24 * HOUR, end)
            inside = [moment for moment in starts if low <= moment < high]
            yield {
                "user_id": user,
                "window_index": index + 1,
                "window_start": low,
                "window_end": high,
                "workouts": len(inside),
                "first_start": min(inside, default=None),
                "last_start": max(inside, default=None),
            }


def compact_records(tables):
    for row in current(get_landed_records(tables)):
        shown = select_fields(row, "endpoint", "seq", "user_id", "record_id", "copies")
        yield {**shown, "updated_at": parse_timestamp(row["updated_at"])}


def record_versions(tables):
    rows = [
        {
            **row,
            "record_id": record_id(row["endpoint"], row),
            "updated_at": parse_timestamp(row["updated_at"]),
        }
        for row in get_landed_records(tables)
    ]
    usable = [row for row in rows if row["record_id"] is not None and row["updated_at"]]
    for copies in groups(usable, "endpoint", "user_id", "record_id").values():
        for place, (version, same) in enumerate(
            sorted(groups(copies, "updated_at").items()), 1
        ):
            newer = [copy for copy in copies if copy["updated_at"] > version]
            yield {
                **select_fields(
                    same[0], "endpoint", "user_id", "record_id", "updated_at"
                ),
                "version_no": place,
                "valid_to": min((copy["updated_at"] for copy in newer), default=None),
                "first_seen_at": min(copy["snapshot_at"] for copy in same),
                "copies": len(same),
                "late_copies": sum(
                    any(copy["seq"] > other["seq"] for other in newer) for copy in same
                ),
            }


def write_snapshots(tables):
    for rows in groups(
        get_landed_records(tables), "endpoint", "user_id", "snapshot_at"
    ).values():
        yield {
            **select_fields(rows[0], "endpoint", "user_id", "snapshot_at"),
            "stamp": rows[0]["snapshot_at"].strftime("%Y-%m-%dT%H-%M-%SZ"),
            "records": len(rows),
            "scored": len(drop_nulls(row["score"] for row in rows)),
            "max_updated_text": max(
                drop_nulls(row["updated_at"] for row in rows), default=None
            ),
        }


def heavy_accounts(tables):
    for endpoint, table in ENDPOINT_TABLES.items():
        for user, rows in groups(tables[table], "user_id").items():
            if len(rows) * 100 >= len(tables[table]):
                yield dict(
                    endpoint=endpoint,
                    user_id=user,
                    est_rows=len(rows),
                    total_rows=len(tables[table]),
                )


stream_daily_refresh = daily_from_records

"""Brute-force reference implementations for baselines, fatigue flags, weekly rollups and deterministic models."""

import csv
import re
import statistics
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import groupby, product

import numpy as np

from tests.brute_force.basics import (
    DAY,
    day,
    get_nested,
    groups,
    parse_timestamp,
    drop_nulls,
    mean,
    as_finite_float,
    select_fields,
)
from tests.brute_force.daily import (
    CYCLE_FIELDS,
    RECOVERY_FIELDS,
    SLEEP_FIELDS,
    SLEEP_STAGES,
    daily_from_records,
    matches,
    of,
    per_user,
    get_stage_millis,
)
from tests.brute_force.snapshots import daily_from_files, is_buildable, parse_snapshots

SCORE = "recovery_score"
HRV = "hrv_rmssd_milli"
RHR = "resting_hr"
HOURS = "sleep_asleep_hours_est"
STRAIN = "cycle_strain"
TREND_METRICS = (SCORE, HRV, RHR, HOURS, STRAIN)
WORKOUT_METRICS = (
    "workout_count",
    "workout_minutes",
    "workout_strain_sum",
    "workout_kj_sum",
)
METRICS = (*RECOVERY_FIELDS, *SLEEP_FIELDS, HOURS, *CYCLE_FIELDS, *WORKOUT_METRICS)
FLAGS = [
    f"flag_{kind}"
    for kind in "low_hrv high_rhr low_sleep high_strain fatigue_red fatigue_yellow".split()
]
MIN_PERIODS_BY_WINDOW = {7: 3, 14: 5, 30: 10}
MEAN_COLUMNS = {
    "avg_recovery": SCORE,
    "avg_hrv_rmssd_milli": HRV,
    "avg_resting_hr": RHR,
    "avg_sleep_hours": HOURS,
    "avg_resp_rate": "resp_rate",
}
SUM_COLUMNS = {
    "sum_cycle_strain": STRAIN,
    "sum_cycle_kj": "cycle_kilojoule",
    "sum_workout_count": "workout_count",
    "sum_workout_minutes": "workout_minutes",
    "sum_workout_strain": "workout_strain_sum",
    "sum_workout_kj": "workout_kj_sum",
}


def history(tables):
    return [
        {**row, **{name: as_finite_float(row[name]) for name in METRICS}}
        for row in tables["daily_history"]
    ]


def get_user_series(days, cut=False):
    """Yield each user's daily rows sorted by date, limited to their last 91 calendar days if ``cut`` is set."""
    for series in groups(days, "user_id").values():
        series = sorted(series, key=lambda row: row["date"])
        yield [
            row
            for row in series
            if not cut or row["date"] >= series[-1]["date"] - 90 * DAY
        ]


def baseline(series, index, metric, window_size=14):
    return mean(
        (row[metric] for row in series[max(0, index + 1 - window_size) : index + 1]),
        MIN_PERIODS_BY_WINDOW[window_size],
    )


def compute_fatigue_signals(
    series, index, hrv_drop_pct=10, rhr_rise_bpm=3, sleep_low_minutes=390
):
    row = series[index]
    hrv_baseline = baseline(series, index, HRV)
    rhr_baseline = baseline(series, index, RHR)
    return [
        None not in (row[HRV], hrv_baseline)
        and row[HRV] < hrv_baseline * (1 - hrv_drop_pct / 100),
        None not in (row[RHR], rhr_baseline) and row[RHR] > rhr_baseline + rhr_rise_bpm,
        row[HOURS] is not None and row[HOURS] < sleep_low_minutes / 60,
    ]


def add_fatigue_flags(days, cut):
    for series in get_user_series(days, cut):
        for index, row in enumerate(series):
            signals = compute_fatigue_signals(series, index)
            flag_values = [
                *signals,
                (row[STRAIN] or 0) >= 14,
                sum(signals) >= 2,
                any(signals),
            ]
            yield {**row, **dict(zip(FLAGS, flag_values, strict=True))}


def get_week_label(date):
    week_start = date - (date.weekday() - 1) % 7 * DAY
    return f"{week_start}/{week_start + 6 * DAY}"


def add_week_label(days):
    return [{**row, "week": get_week_label(row["date"])} for row in days]


def summarise_week(rows):
    return {
        **select_fields(rows[0], "user_id", "week"),
        **{
            name: mean(row[metric] for row in rows)
            for name, metric in MEAN_COLUMNS.items()
        },
        **{
            name: sum(drop_nulls(row[metric] for row in rows))
            for name, metric in SUM_COLUMNS.items()
        },
    }


def report(days, cut=True):
    for rows in groups(
        add_week_label(add_fatigue_flags(days, cut)), "user_id", "week"
    ).values():
        yield {
            **summarise_week(rows),
            **{flag: sum(row[flag] for row in rows) for flag in FLAGS},
        }


def last(rows, limit):
    for user_rows in groups(rows, "user_id").values():
        yield from (
            {**row, "recency": rank}
            for rank, row in enumerate(user_rows[::-1][:limit], 1)
        )


def trailing_days(tables):
    return [
        row for series in get_user_series(history(tables), cut=True) for row in series
    ]


def rolling_baselines(tables):
    for series in get_user_series(history(tables), cut=True):
        for index, row in enumerate(series):
            result = select_fields(row, "user_id", "date")
            for metric in TREND_METRICS:
                result.update(
                    {
                        f"{metric}_{window_size}d_avg": baseline(
                            series, index, metric, window_size
                        )
                        for window_size in MIN_PERIODS_BY_WINDOW
                    }
                )
                value = row[metric]
                avg_14d = result[f"{metric}_14d_avg"]
                result[f"{metric}_delta_vs_14d"] = (
                    None if None in (value, avg_14d) else value - avg_14d
                )
                result[f"{metric}_pct_vs_14d"] = (
                    None
                    if value is None or not avg_14d
                    else (value / avg_14d - 1) * 100
                )
            yield result


def calendar_baselines(tables):
    for series in get_user_series(history(tables)):
        for row in series:
            result = select_fields(row, "user_id", "date")
            for window_size, min_periods in MIN_PERIODS_BY_WINDOW.items():
                window_rows = [
                    other
                    for other in series
                    if 0 <= (row["date"] - other["date"]).days < window_size
                ]
                for metric in (HRV, RHR, STRAIN):
                    result[f"{metric}_{window_size}d_avg"] = mean(
                        (other[metric] for other in window_rows), min_periods
                    )
            acute_load = result["cycle_strain_7d_avg"]
            chronic_load = result["cycle_strain_30d_avg"]
            yield {
                **result,
                "load_ratio": (
                    acute_load / chronic_load
                    if acute_load is not None and chronic_load
                    else None
                ),
            }


def fatigue_flags(tables, cut=True):
    return [
        select_fields(row, "user_id", "date", *TREND_METRICS, *FLAGS)
        for row in add_fatigue_flags(history(tables), cut)
    ]


def recent_days(tables):
    return last(fatigue_flags(tables), 14)


def stream_fatigue_alerts(tables, cut=False):
    return [
        row
        for row in fatigue_flags(tables, cut)
        if row["flag_fatigue_yellow"] or row["flag_high_strain"]
    ]


def alerts(tables):
    return last(stream_fatigue_alerts(tables, cut=True), 20)


def coverage_profile(tables):
    for series in get_user_series(history(tables), cut=True):
        yield {
            "user_id": series[0]["user_id"],
            "window_start": series[-1]["date"] - 90 * DAY,
            "window_end": series[-1]["date"],
            "day_count": len(series),
            "missing_sleep_days": sum(row[HOURS] is None for row in series),
        }


def weekly_rollup(tables):
    return report(history(tables), cut=False)


def stream_weekly_rollup(tables):
    rows_by_user_week = groups(add_week_label(history(tables)), "user_id", "week")
    return [
        {**summarise_week(rows), "day_count": len(rows)}
        for rows in rows_by_user_week.values()
    ]


def recent_weeks(tables):
    for row in last(report(history(tables)), 8):
        yield {
            **row,
            "week_start": day(row["week"][:10]),
            "week_end": day(row["week"][11:]),
        }


def week_over_week(tables):
    for user_id, weeks in groups(recent_weeks(tables), "user_id").items():
        for metric in (*MEAN_COLUMNS, *SUM_COLUMNS, *FLAGS) if len(weeks) > 1 else ():
            current = weeks[0][metric]
            previous = weeks[1][metric]
            yield {
                "user_id": user_id,
                "metric": metric,
                "this_week_label": weeks[0]["week"],
                "last_week_label": weeks[1]["week"],
                "this_week": current,
                "last_week": previous,
                "delta": None if None in (current, previous) else current - previous,
            }


def week_summary_text(tables):
    column_formats = {
        "avg_recovery": ("Avg recovery", "0.1"),
        "avg_hrv_rmssd_milli": ("Avg HRV (RMSSD milli)", "0.1"),
        "avg_resting_hr": ("Avg resting HR", "0.1"),
        "avg_sleep_hours": ("Avg sleep (hours est)", "0.01"),
        "sum_cycle_strain": ("Total strain", "0.1"),
        "sum_workout_count": ("Workouts", "1"),
        "sum_workout_minutes": ("Workout minutes", "1"),
        "flag_fatigue_red": ("Red fatigue days", "1"),
        "flag_fatigue_yellow": ("Yellow fatigue days", "1"),
    }
    for week in last(report(history(tables)), 1):
        lines = [
            f"- {label}: {Decimal(str(week[column])).quantize(Decimal(precision), ROUND_HALF_UP)}"
            for column, (label, precision) in column_formats.items()
            if week[column] is not None
        ]
        yield {
            **select_fields(week, "user_id", "week"),
            "summary": "\n".join([f"Week: {week['week']}", *lines]),
        }


def find_date_streaks(series, predicate):
    """Return a user's streaks of consecutive dates that satisfy ``predicate``, as lists of (date, row or None)."""
    rows_by_date = {row["date"]: row for row in series}
    dates = [
        series[0]["date"] + offset * DAY
        for offset in range((series[-1]["date"] - series[0]["date"]).days + 1)
    ]
    calendar = [(date, rows_by_date.get(date)) for date in dates]
    return [
        list(streak)
        for is_match, streak in groupby(calendar, lambda item: bool(predicate(item[1])))
        if is_match
    ]


def fatigue_streaks(tables):
    for series in get_user_series(add_fatigue_flags(history(tables), cut=False)):
        for streak in find_date_streaks(
            series, lambda row: row and row["flag_fatigue_yellow"]
        ):
            yield {
                "user_id": series[0]["user_id"],
                "first_date": streak[0][0],
                "last_date": streak[-1][0],
                "streak_days": len(streak),
                "red_days": sum(row["flag_fatigue_red"] for _, row in streak),
                "min_recovery": min(
                    drop_nulls(row[SCORE] for _, row in streak), default=None
                ),
            }


def wear_gaps(tables):
    for series in get_user_series(history(tables)):
        for gap in find_date_streaks(
            series, lambda row: row is None or row[SCORE] is None
        ):
            yield {
                "user_id": series[0]["user_id"],
                "first_date": gap[0][0],
                "last_date": gap[-1][0],
                "gap_days": len(gap),
                "absent_days": sum(row is None for _, row in gap),
            }


def threshold_sweep(tables):
    all_series = list(get_user_series(history(tables), cut=True))
    for thresholds in product((5, 10, 15), (2, 3, 5), (360, 390, 420)):
        signal_counts = [
            [
                sum(compute_fatigue_signals(series, index, *thresholds))
                for index in range(len(series))
            ]
            for series in all_series
        ]
        yield {
            **dict(
                zip(
                    ("hrv_drop_pct", "rhr_rise_bpm", "sleep_low_minutes"),
                    thresholds,
                    strict=True,
                )
            ),
            "day_count": sum(map(len, signal_counts)),
            "yellow_days": sum(
                count >= 1 for user_counts in signal_counts for count in user_counts
            ),
            "red_days": sum(
                count >= 2 for user_counts in signal_counts for count in user_counts
            ),
            "red_users": sum(max(user_counts) >= 2 for user_counts in signal_counts),
        }


def population_weekly(tables):
    for week, rows in groups(
        add_week_label(add_fatigue_flags(history(tables), cut=False)), "week"
    ).items():
        user_groups = groups(rows, "user_id").values()
        yield {
            "week": week,
            "users": len(user_groups),
            "day_count": len(rows),
            "red_users": sum(
                any(row["flag_fatigue_red"] for row in user_rows)
                for user_rows in user_groups
            ),
            "yellow_share": mean(row["flag_fatigue_yellow"] for row in rows),
            "red_share": mean(row["flag_fatigue_red"] for row in rows),
            "avg_recovery": mean(row[SCORE] for row in rows),
            "median_user_strain": statistics.median(
                sum(drop_nulls(row[STRAIN] for row in user_rows))
                for user_rows in user_groups
            ),
        }


def recovery_after_high_strain(tables):
    for series, lag in product(get_user_series(history(tables)), (1, 2, 3)):
        recovery_by_date = {row["date"]: row[SCORE] for row in series}
        pairs = [
            (row[STRAIN], recovery_by_date.get(row["date"] + lag * DAY))
            for row in series
            if row[STRAIN] is not None
        ]
        high_strain_scores, low_strain_scores = (
            drop_nulls(
                recovery for strain, recovery in pairs if (strain >= 14) == is_high
            )
            for is_high in (True, False)
        )
        if high_strain_scores or low_strain_scores:
            yield {
                "user_id": series[0]["user_id"],
                "lag_days": lag,
                "hard_days": len(high_strain_scores),
                "easy_days": len(low_strain_scores),
                "recovery_after_hard": mean(high_strain_scores),
                "recovery_after_easy": mean(low_strain_scores),
            }


def scan_daily_csv(tables):
    def parse_number(cell):
        decimal_match = re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", cell or ""
        )
        return as_finite_float(float(cell)) if decimal_match else None

    for file in tables["daily_files"]:
        lines = [
            next(csv.reader([line]))
            for line in re.split(r"\r?\n", file["body"])
            if line
        ]
        rows = []
        for line_no, line in enumerate(lines[1:], 1):
            cells = dict(zip(lines[0], line, strict=False))
            row = {
                name: parse_number(cells.get(name))
                for name in (*METRICS, "workout_avg_hr_mean", "workout_max_hr_max")
            }
            row.update({name: row[name] or 0.0 for name in WORKOUT_METRICS})
            rows.append(
                {
                    "user_id": file["user_id"],
                    "line_no": line_no,
                    "date": day(cells.get("date")),
                    **row,
                }
            )
        rows.sort(key=lambda row: (row["date"] is None, row["date"], row["line_no"]))
        yield from ({**row, "sort_no": sort_no} for sort_no, row in enumerate(rows, 1))


def weekly_report(tables):
    return report(row for row in scan_daily_csv(tables) if row["date"])


def weekly_from_records(tables):
    return report(daily_from_records(tables))


def republish_and_report(tables):
    def round_float(value):
        return (
            float(Decimal(repr(value)).quantize(Decimal("1e-6"), ROUND_HALF_UP))
            if type(value) is float
            else value
        )

    days = []
    for user_files in groups(parse_snapshots(tables), "user_id").values():
        initial_files = [
            file
            for file in user_files
            if file["landed_at"] < parse_timestamp("2025-12-07")
        ]
        daily_rows = daily_from_files(
            user_files if is_buildable(user_files) else initial_files
        )
        days += [
            {name: round_float(value) for name, value in row.items()}
            for row in daily_rows
        ]
    rows_by_user_week = groups(
        add_week_label(add_fatigue_flags(days, cut=True)), "user_id", "week"
    )
    return [
        {**row, "day_count": len(rows_by_user_week[row["user_id"], row["week"]])}
        for row in report(days)
    ]


def sleep_shortfall(tables):
    def get_asleep_millis(sleep):
        in_bed = get_stage_millis(sleep, "in_bed")
        awake = get_stage_millis(sleep, "awake")
        return None if None in (in_bed, awake) else in_bed - awake

    cycle_rows = []
    for user_records in per_user(tables):
        all_sleeps = of(user_records, "sleep")
        for cycle in of(user_records, "cycle"):
            sleeps, date = matches(cycle, all_sleeps) or [{}], day(cycle["start"])
            need_components = [
                get_nested(sleeps[0], "score", "sleep_needed", f"{component}_milli")
                for component in ("baseline", "from_strain")
            ]
            if None not in (date, get_asleep_millis(sleeps[0]), *need_components):
                asleep_millis = sum(drop_nulls(map(get_asleep_millis, sleeps)))
                nap_millis = sum(
                    drop_nulls(get_asleep_millis(s) for s in sleeps if s["nap"])
                )
                durations = dict(
                    need=sum(need_components),
                    slept=asleep_millis,
                    nap=nap_millis,
                    stages=[get_stage_millis(sleeps[0], s) for s in SLEEP_STAGES],
                )
                cycle_rows.append(
                    dict(durations, user_id=cycle["user_id"], week=get_week_label(date))
                )
    for rows in groups(cycle_rows, "user_id", "week").values():
        complete_stages = [row["stages"] for row in rows if None not in row["stages"]]
        light, deep, rem = (
            sum(stages[index] for stages in complete_stages) for index in (2, 3, 4)
        )
        shortfalls = [
            row["need"] - row["slept"] for row in rows if row["slept"] < row["need"]
        ]
        yield {
            **select_fields(rows[0], "user_id", "week"),
            **dict(
                cycle_count=len(rows),
                short_cycles=len(shortfalls),
                shortfall_hours=sum(shortfalls) / 3.6e6,
            ),
            **{
                f"avg_{name}_hours": mean(row[name] / 3.6e6 for row in rows)
                for name in ("need", "slept", "nap")
            },
            "slow_wave_share": deep / total if (total := light + deep + rem) else None,
            "rem_share": rem / total if total else None,
        }


def write_daily_csv(tables):
    for series in get_user_series(history(tables)):
        for line_no, row in enumerate(series, 1):
            cells = [
                (
                    ""
                    if row[m] is None
                    else f"{row[m]:.{0 if m == WORKOUT_METRICS[0] else 6}f}"
                )
                for m in METRICS
            ]
            yield {
                **select_fields(row, "user_id", "date"),
                "line_no": line_no,
                "line": ",".join([str(row["date"]), *cells]),
            }


def robust_baselines(tables):
    for series in get_user_series(history(tables)):
        sample = hrv_values = [
            Fraction(value) for value in drop_nulls(row[HRV] for row in series)
        ]
        iterations = 0
        while sample:
            hrv_mean, variance = statistics.mean(sample), statistics.pvariance(sample)
            inliers = [
                value for value in sample if (value - hrv_mean) ** 2 <= 9 * variance
            ]
            if len(inliers) == len(sample):
                summary = {
                    "hrv_mean": float(hrv_mean),
                    "hrv_sd": float(variance) ** 0.5,
                    "kept": len(sample),
                }
                yield {
                    "user_id": series[0]["user_id"],
                    **summary,
                    "removed": len(hrv_values) - len(sample),
                    "rounds": iterations,
                }
                break
            sample, iterations = inliers, iterations + 1


def personal_strain_response(tables):
    for series in get_user_series(history(tables)):
        previous_day_strain = {row["date"] + DAY: row[STRAIN] for row in series}
        examples = [
            (1.0, previous_day_strain.get(row["date"]), row[HOURS], row[SCORE])
            for row in series
        ]
        data = np.array([example for example in examples if None not in example])
        if len(data) < 10:
            continue
        features = data[:, :3]
        target = data[:, 3]
        fit_values = [None] * 4
        if (
            np.ptp(features[:, 1])
            and np.ptp(features[:, 2])
            and np.corrcoef(features[:, 1:].T)[0, 1] ** 2 <= 0.999999
        ):
            coefficients = np.linalg.lstsq(features, target)[0]
            fit_values = [
                *coefficients,
                np.sqrt(np.mean((features @ coefficients - target) ** 2)),
            ]
        fit_summary = dict(
            zip(
                ("intercept", "strain_coef", "sleep_coef", "rmse"),
                fit_values,
                strict=True,
            )
        )
        yield {"user_id": series[0]["user_id"], "examples": len(data), **fit_summary}


def vitals_anomalies(tables):
    vital_columns, rows, z_scores = (HRV, RHR, "resp_rate", "skin_temp_c"), [], []
    for series in get_user_series(
        row
        for row in history(tables)
        if None not in select_fields(row, *vital_columns).values()
    ):
        values = np.array([[row[name] for name in vital_columns] for row in series])
        if len(series) >= 10 and np.ptp(values, axis=0).all():
            rows += series
            z_scores += list((values - values.mean(axis=0)) / values.std(axis=0))
    correlation_matrix = (
        np.mean([np.outer(z, z) for z in z_scores], axis=0) if rows else None
    )
    for row, z in zip(rows, z_scores, strict=True):
        squared_mahalanobis = float(z @ np.linalg.solve(correlation_matrix, z))
        yield {
            **select_fields(row, "user_id", "date"),
            "score": squared_mahalanobis,
            "unusual": squared_mahalanobis > 13.28,
        }

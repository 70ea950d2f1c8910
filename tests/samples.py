"""Synthetic test data for one user and one day: a record per endpoint and the expected daily row."""

from datetime import date

EFFORT_FIELDS = ("strain", "kilojoule", "average_heart_rate", "max_heart_rate")

RECORDS = {
    "cycle": {
        "id": 31,
        "start": "2025-11-20T05:30:00Z",
        "end": "2025-11-21T04:45:00Z",
        "score": dict(zip(EFFORT_FIELDS, (12.25, 9400, 71, 168), strict=True)),
    },
    "recovery": {
        "cycle_id": "31",
        "score": {"recovery_score": 64, "hrv_rmssd_milli": 51.1234567},
    },
    "sleep": {
        "id": "night",
        "cycle_id": 31,
        "start": "2025-11-20T05:30:00Z",
        "nap": False,
        "score": {
            "stage_summary": {
                "total_in_bed_time_milli": 25_200_000,
                "total_awake_time_milli": 2.7e6,
            }
        },
    },
    "workout": {
        "id": "run",
        "start": "2025-11-20T17:00:00Z",
        "end": "2025-11-20T17:40:00Z",
        "note": "Rückenwind",
        "score": dict(zip(EFFORT_FIELDS, (9.5, 1500, 140, 166), strict=True)),
    },
}

DAILY_ROW = {
    "date": date(2025, 11, 20),
    "recovery_score": 64,
    "sleep_asleep_hours_est": 6.25,
    "cycle_strain": 12.25,
    "workout_count": 1,
    "workout_minutes": 40,
    "workout_strain_sum": 9.5,
    "workout_kj_sum": 1500,
}

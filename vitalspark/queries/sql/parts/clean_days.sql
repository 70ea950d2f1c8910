-- The daily history without non-finite numbers.
SELECT user_id, date, workout_count,
    CASE WHEN isfinite(COLUMNS(* EXCLUDE (user_id, date, workout_count)))
        THEN COLUMNS(* EXCLUDE (user_id, date, workout_count)) END AS "\0"
FROM daily_history

WITH wide AS (
    SELECT c.user_id, c.date,
        row_number() OVER (PARTITION BY c.user_id, c.date ORDER BY c.start_at, c.id NULLS LAST, c.seq) AS turn,
        r.* EXCLUDE (user_id, cycle_id, created_at, recovery_seq),
        s.* EXCLUDE (user_id, cycle_id, sleep_seq, sleep_start, nap),
        c.cycle_strain, c.cycle_kilojoule, c.cycle_avg_hr, c.cycle_max_hr
    FROM (
        -- include parts/current_copies
    ) c
    LEFT JOIN (
        -- include latest_recovery
    ) r ON r.user_id = c.user_id AND r.cycle_id = c.id
    LEFT JOIN (
        -- include main_sleep
    ) s ON s.user_id = c.user_id AND s.cycle_id = c.id
    WHERE c.endpoint = 'cycle' AND c.date IS NOT NULL
), collapsed AS (
    SELECT user_id, date, arg_min(COLUMNS(* EXCLUDE (user_id, date, turn)), turn) AS "\0"
    FROM wide
    GROUP BY user_id, date
)
SELECT collapsed.*,
    coalesce(workout_count, 0) AS workout_count, coalesce(workout_minutes, 0) AS workout_minutes,
    coalesce(workout_strain_sum, 0) AS workout_strain_sum, coalesce(workout_kj_sum, 0) AS workout_kj_sum
FROM collapsed
LEFT JOIN (
    -- include workout_daily
) USING (user_id, date)

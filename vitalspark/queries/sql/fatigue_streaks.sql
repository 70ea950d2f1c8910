SELECT user_id, min(date) AS first_date, max(date) AS last_date, count(*) AS streak_days,
    count(*) FILTER (flag_fatigue_red) AS red_days, min(recovery_score) AS min_recovery
FROM (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY date) AS INTEGER) AS streak
    FROM (
        -- include all_alerts
    )
    WHERE flag_fatigue_yellow
)
GROUP BY user_id, streak

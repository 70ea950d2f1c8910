SELECT user_id, max(date) - 90 AS window_start, max(date) AS window_end, count(*) AS day_count,
    count(*) - count(sleep_asleep_hours_est) AS missing_sleep_days
FROM (
    -- include trailing_days
)
GROUP BY user_id

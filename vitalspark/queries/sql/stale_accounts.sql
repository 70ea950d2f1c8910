WITH runs AS (
    SELECT *, max(finished_at) FILTER (ok) OVER (PARTITION BY user_id) AS last_success_at
    FROM (
        -- include run_log
    )
), aged AS (
    SELECT *, (epoch_us((SELECT max(logged_at) FROM run_events)) - epoch_us(last_success_at)) / 3600000000 AS hours_since,
        coalesce(started_at > last_success_at, true) AS since
    FROM runs
)
SELECT user_id, last_success_at, hours_since, coalesce(hours_since > 48, true) AS stale,
    count(*) FILTER (since AND NOT ok) AS failed_since, count(*) FILTER (since AND ok IS NULL) AS open_since
FROM aged
GROUP BY user_id, last_success_at, hours_since

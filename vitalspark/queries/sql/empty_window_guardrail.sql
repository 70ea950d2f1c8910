SELECT user_id, run_id, count(*) FILTER (suspicious) AS empty_any,
    count(*) FILTER (suspicious AND endpoint IN ('cycle', 'recovery')) AS empty_required, empty_required = 0 AS passed
FROM (
    SELECT DISTINCT *,
        ok AND record_count = 0 AND epoch_us(window_end) - epoch_us(window_start) > 6 * 3600000000 AS suspicious
    FROM fetch_log
)
GROUP BY user_id, run_id

SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000 AS gap_hours
FROM (
    SELECT user_id, endpoint, max(window_end) OVER earlier AS gap_start, window_start AS gap_end
    FROM fetch_log
    WHERE ok AND window_start < window_end
    WINDOW earlier AS (
        PARTITION BY user_id, endpoint ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
WHERE gap_start < gap_end

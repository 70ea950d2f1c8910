WITH days AS (
    -- include trailing_days
)
SELECT *, CAST(left(week, 10) AS DATE) AS week_start, CAST(right(week, 10) AS DATE) AS week_end,
    CAST(row_number() OVER (PARTITION BY user_id ORDER BY week DESC) AS INTEGER) AS recency
FROM (
    -- include parts/roll_up
)
QUALIFY recency <= 8

WITH days AS (
    SELECT *
    FROM (
        -- include daily_from_records
    )
    QUALIFY date >= max(date) OVER (PARTITION BY user_id) - 90
)
-- include parts/roll_up

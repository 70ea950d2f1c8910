SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY date DESC) AS INTEGER) AS recency
FROM (
    -- include fatigue_flags
)
QUALIFY recency <= 14

SELECT user_id, date, CAST(row_number() OVER (PARTITION BY user_id ORDER BY date DESC) AS INTEGER) AS recency,
    * EXCLUDE (user_id, date)
FROM (
    -- include fatigue_flags
)
WHERE flag_fatigue_yellow OR flag_high_strain
QUALIFY recency <= 20

WITH days AS (
    -- include parts/clean_days
)
-- include parts/roll_up

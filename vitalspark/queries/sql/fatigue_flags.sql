WITH days AS (
    -- include trailing_days
)
SELECT user_id, date, recovery_score, hrv_rmssd_milli, resting_hr, sleep_asleep_hours_est, cycle_strain,
    COLUMNS('^flag_')
FROM (
    -- include parts/flag_days
)

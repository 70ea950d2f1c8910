WITH days AS (
    -- include parts/clean_days
)
SELECT user_id, date, recovery_score, hrv_rmssd_milli, resting_hr, sleep_asleep_hours_est, cycle_strain,
    COLUMNS('^flag_')
FROM (
    -- include parts/flag_days
)
WHERE flag_fatigue_yellow OR flag_high_strain

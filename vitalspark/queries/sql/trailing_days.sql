SELECT user_id, date, recovery_score, hrv_rmssd_milli, resting_hr, spo2_pct, skin_temp_c,
    sleep_perf_pct, sleep_eff_pct, sleep_consistency_pct, resp_rate, sleep_asleep_hours_est,
    cycle_strain, cycle_kilojoule, cycle_avg_hr, cycle_max_hr,
    workout_count, workout_minutes, workout_strain_sum, workout_kj_sum
FROM (
    -- include parts/clean_days
)
QUALIFY date >= max(date) OVER (PARTITION BY user_id) - 90

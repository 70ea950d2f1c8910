-- The weeks of a table named days. Weeks start on Tuesday.
SELECT user_id, tuesday || '/' || (tuesday + 6) AS week,
    avg(recovery_score) AS avg_recovery,
    avg(hrv_rmssd_milli) AS avg_hrv_rmssd_milli,
    avg(resting_hr) AS avg_resting_hr,
    avg(sleep_asleep_hours_est) AS avg_sleep_hours,
    avg(resp_rate) AS avg_resp_rate,
    coalesce(sum(cycle_strain), 0) AS sum_cycle_strain,
    coalesce(sum(cycle_kilojoule), 0) AS sum_cycle_kj,
    CAST(coalesce(sum(workout_count), 0) AS BIGINT) AS sum_workout_count,
    coalesce(sum(workout_minutes), 0) AS sum_workout_minutes,
    coalesce(sum(workout_strain_sum), 0) AS sum_workout_strain,
    coalesce(sum(workout_kj_sum), 0) AS sum_workout_kj,
    count(*) FILTER (flag_fatigue_red) AS flag_fatigue_red,
    count(*) FILTER (flag_fatigue_yellow) AS flag_fatigue_yellow,
    count(*) FILTER (flag_high_strain) AS flag_high_strain,
    count(*) FILTER (flag_low_sleep) AS flag_low_sleep,
    count(*) FILTER (flag_low_hrv) AS flag_low_hrv,
    count(*) FILTER (flag_high_rhr) AS flag_high_rhr
FROM (
    SELECT *, CAST(date_trunc('week', date - 1) AS DATE) + 1 AS tuesday
    FROM (
        -- include parts/flag_days
    )
)
GROUP BY user_id, tuesday

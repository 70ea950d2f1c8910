-- All rows of the four record tables, flat, with parsed times and without non-finite numbers.
WITH stacked AS (
    SELECT 'cycle' AS endpoint, * EXCLUDE (score), id AS record_id,
        score.strain AS n_cycle_strain, score.kilojoule AS n_cycle_kilojoule,
        score.average_heart_rate AS n_cycle_avg_hr, score.max_heart_rate AS n_cycle_max_hr
    FROM cycles
    UNION ALL BY NAME
    SELECT 'recovery' AS endpoint, * EXCLUDE (score), cycle_id || coalesce(':' || sleep_id, '') AS record_id,
        score.recovery_score AS n_recovery_score, score.hrv_rmssd_milli AS n_hrv_rmssd_milli,
        score.resting_heart_rate AS n_resting_hr, score.spo2_percentage AS n_spo2_pct,
        score.skin_temp_celsius AS n_skin_temp_c
    FROM recoveries
    UNION ALL BY NAME
    SELECT 'sleep' AS endpoint, * EXCLUDE (score), id AS record_id,
        score.sleep_performance_percentage AS n_sleep_perf_pct, score.sleep_efficiency_percentage AS n_sleep_eff_pct,
        score.sleep_consistency_percentage AS n_sleep_consistency_pct, score.respiratory_rate AS n_resp_rate,
        score.stage_summary.total_in_bed_time_milli / 3600000
            - score.stage_summary.total_awake_time_milli / 3600000 AS n_sleep_asleep_hours_est
    FROM sleeps
    UNION ALL BY NAME
    SELECT 'workout' AS endpoint, * EXCLUDE (score, strain, kilojoule), id AS record_id,
        strain AS n_flat_strain, kilojoule AS n_flat_kj, score.strain AS n_scored_strain,
        score.kilojoule AS n_scored_kj, score.average_heart_rate AS n_avg_hr, score.max_heart_rate AS n_max_hr
    FROM workouts
), timed AS (
    SELECT *, list_transform([updated_at, created_at, start_at, end_at],
        -- include parts/read_time
    ) AS times
    FROM stacked
)
SELECT endpoint, seq, user_id, snapshot_at, record_id, id, cycle_id, score_state, nap, duration_milli,
    times[1] AS updated_at, times[2] AS created_at, times[3] AS start_at, times[4] AS end_at,
    CAST(timezone('UTC', times[3]) AS DATE) AS date,
    CASE WHEN isfinite(COLUMNS('^n_(.*)')) THEN COLUMNS('^n_(.*)') END AS "\1"
FROM timed

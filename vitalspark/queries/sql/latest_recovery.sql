SELECT user_id, cycle_id, created_at, seq AS recovery_seq,
    recovery_score, hrv_rmssd_milli, resting_hr, spo2_pct, skin_temp_c
FROM (
    -- include parts/current_copies
)
WHERE endpoint = 'recovery' AND cycle_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, cycle_id ORDER BY created_at DESC NULLS LAST, seq DESC) = 1

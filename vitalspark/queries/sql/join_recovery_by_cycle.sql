WITH records AS (
    -- include parts/current_copies
)
SELECT c.seq AS cycle_seq,
    CAST(count(r.seq) OVER (PARTITION BY c.seq ORDER BY r.created_at DESC NULLS LAST, r.seq DESC) AS INTEGER)
        AS recovery_rank,
    c.user_id, c.id AS cycle_id, c.date, r.seq AS recovery_seq,
    r.recovery_score, r.hrv_rmssd_milli, r.resting_hr, r.spo2_pct, r.skin_temp_c
FROM (FROM records WHERE endpoint = 'cycle') c
LEFT JOIN (FROM records WHERE endpoint = 'recovery') r ON r.user_id = c.user_id AND r.cycle_id = c.id

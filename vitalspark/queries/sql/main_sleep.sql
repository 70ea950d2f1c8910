SELECT user_id, cycle_id, seq AS sleep_seq, start_at AS sleep_start, nap,
    sleep_perf_pct, sleep_eff_pct, sleep_consistency_pct, resp_rate, sleep_asleep_hours_est
FROM (
    -- include parts/current_copies
)
WHERE endpoint = 'sleep' AND cycle_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, cycle_id ORDER BY nap NULLS LAST, start_at DESC NULLS LAST, seq DESC) = 1

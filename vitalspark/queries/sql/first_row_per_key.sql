SELECT user_id, date, seq, id, snapshot_at, score_state, cycle_strain, count(*) OVER same_day AS rows_seen
FROM (
    -- include parts/landed
)
WHERE endpoint = 'cycle' AND date IS NOT NULL
WINDOW same_day AS (PARTITION BY user_id, date)
QUALIFY seq = min(seq) OVER same_day

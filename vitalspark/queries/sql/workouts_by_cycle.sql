WITH records AS (
    -- include parts/current_copies
), candidates AS (
    SELECT w.seq, w.user_id, w.date, w.start_at,
        (SELECT c.seq FROM records c WHERE c.endpoint = 'cycle' AND c.user_id = w.user_id AND c.start_at <= w.start_at
         ORDER BY c.start_at DESC, c.seq DESC LIMIT 1) AS candidate
    FROM records w
    WHERE w.endpoint = 'workout' AND w.start_at IS NOT NULL
)
SELECT w.seq AS workout_seq, w.user_id, w.date AS workout_date, c.seq AS cycle_seq, c.id AS cycle_id,
    c.date AS cycle_date, (epoch_us(w.start_at) - epoch_us(c.start_at)) / 3600000000 AS hours_into_cycle
FROM candidates w
LEFT JOIN (FROM records WHERE endpoint = 'cycle') c
    ON c.seq = w.candidate AND (c.end_at IS NULL OR c.end_at > w.start_at)

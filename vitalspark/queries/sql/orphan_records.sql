WITH records AS (
    -- include parts/current_copies
), dated AS (
    FROM records WHERE endpoint = 'cycle' AND date IS NOT NULL
), explained AS (
    SELECT endpoint, seq, user_id, CASE
        WHEN endpoint IN ('recovery', 'sleep') THEN CASE
            WHEN cycle_id IS NULL THEN 'no_cycle_key'
            WHEN NOT EXISTS (FROM dated c WHERE c.user_id = r.user_id AND c.id = r.cycle_id) THEN 'no_cycle' END
        WHEN date IS NULL THEN 'no_start'
        WHEN NOT EXISTS (FROM dated c WHERE c.user_id = r.user_id AND c.date = r.date) THEN 'no_cycle_on_date'
        END AS reason
    FROM records r
)
SELECT * FROM explained WHERE reason IS NOT NULL

WITH copies AS (
    SELECT *, seq > min(seq) OVER (
        PARTITION BY endpoint, user_id, record_id ORDER BY epoch_us(updated_at)
        RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS late
    FROM (
        -- include parts/landed
    )
    WHERE record_id IS NOT NULL AND updated_at IS NOT NULL
)
SELECT endpoint, user_id, record_id, updated_at,
    CAST(row_number() OVER history AS INTEGER) AS version_no, lead(updated_at) OVER history AS valid_to,
    min(snapshot_at) AS first_seen_at, count(*) AS copies, count(*) FILTER (late) AS late_copies
FROM copies
GROUP BY endpoint, user_id, record_id, updated_at
WINDOW history AS (PARTITION BY endpoint, user_id, record_id ORDER BY updated_at)

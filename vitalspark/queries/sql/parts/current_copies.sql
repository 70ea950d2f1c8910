-- The current copy of every record, with the number of copies.
SELECT *, count(*) OVER same_record AS copies
FROM (
    -- include parts/landed
)
WINDOW same_record AS (PARTITION BY endpoint, user_id, record_id, CASE WHEN record_id IS NULL THEN seq END)
QUALIFY row_number() OVER (same_record ORDER BY updated_at DESC NULLS LAST, seq DESC) = 1

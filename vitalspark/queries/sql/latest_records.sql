SELECT user_id, endpoint, record_id, updated_at, ingested_at, payload_json, count(*) OVER same_key AS stored_rows
FROM raw_records
WINDOW same_key AS (PARTITION BY user_id, endpoint, record_id)
QUALIFY row_number() OVER (same_key ORDER BY updated_at DESC NULLS LAST, ingested_at DESC, payload_json DESC) = 1

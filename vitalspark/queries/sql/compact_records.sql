SELECT endpoint, seq, user_id, record_id, updated_at, copies
FROM (
    -- include parts/current_copies
)

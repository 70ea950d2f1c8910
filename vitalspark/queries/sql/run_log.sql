WITH last_events AS (
    FROM run_events QUALIFY row_number() OVER (PARTITION BY user_id, run_id, phase ORDER BY event_id DESC) = 1
), starts AS (
    -- DuckDB accepts a trailing comma, which JSON does not.
    SELECT *, CASE WHEN json_valid(params_json) AND NOT regexp_matches(params_json, ',\s*}\s*$')
        THEN json_extract(params_json, '$.cmd') END AS cmd
    FROM last_events
    WHERE phase = 'start'
)
SELECT s.user_id, s.run_id, CASE WHEN json_type(s.cmd) = 'VARCHAR' THEN json_extract_string(s.cmd, '$') END AS service,
    s.logged_at AS started_at, f.logged_at AS finished_at, f.ok, s.params_json
FROM starts s
LEFT JOIN (FROM last_events WHERE phase = 'finish') f
    ON f.user_id = s.user_id AND f.run_id = s.run_id AND f.event_id > s.event_id

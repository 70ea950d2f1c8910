WITH numbered AS (
    SELECT *, status_code = 429 OR status_code BETWEEN 500 AND 599 AS retried, row_number() OVER page AS attempt,
        count(*) FILTER (status_code = 429 OR status_code BETWEEN 500 AND 599)
            OVER (page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS retries_before
    FROM (SELECT DISTINCT * FROM api_responses)
    WINDOW page AS (PARTITION BY request_id, endpoint, window_start, page_token ORDER BY response_id)
)
SELECT request_id, endpoint, count(*) FILTER (attempt = 1) AS page_requests, count(*) AS attempts,
    count(*) FILTER (status_code = 429) AS rate_limited,
    count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_errors,
    count(*) FILTER (attempt = 1) - count(*) FILTER (NOT retried) AS gave_up,
    sum(CASE WHEN status_code = 429 AND regexp_full_match(retry_after, '\d+(\.\d+)?') THEN CAST(retry_after AS DOUBLE)
        WHEN retried THEN least(pow(2, attempt - 1), 60) ELSE 0 END) AS wait_seconds
FROM numbered
WHERE attempt <= 7 AND retries_before = attempt - 1
GROUP BY request_id, endpoint

SELECT endpoint, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS fetches,
    count(*) FILTER (NOT ok) AS failed_fetches, count(*) FILTER (ok AND record_count = 0) AS empty_fetches,
    CAST(coalesce(sum(record_count) FILTER (ok), 0) AS BIGINT) AS records
FROM (SELECT DISTINCT * FROM fetch_log)
GROUP BY ALL

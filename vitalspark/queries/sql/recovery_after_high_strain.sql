WITH days AS (
    -- include parts/clean_days
)
SELECT effort.user_id, CAST(later.date - effort.date AS INTEGER) AS lag_days,
    count(*) FILTER (effort.cycle_strain >= 14) AS hard_days,
    count(*) FILTER (effort.cycle_strain < 14) AS easy_days,
    avg(later.recovery_score) FILTER (effort.cycle_strain >= 14) AS recovery_after_hard,
    avg(later.recovery_score) FILTER (effort.cycle_strain < 14) AS recovery_after_easy
FROM days effort
JOIN days later ON later.user_id = effort.user_id AND later.date - effort.date BETWEEN 1 AND 3
WHERE effort.cycle_strain IS NOT NULL AND later.recovery_score IS NOT NULL
GROUP BY ALL

SELECT user_id, date, count(*) AS workout_count,
    sum(coalesce(duration_milli / 60000, (epoch_us(end_at) - epoch_us(start_at)) / 60000000, 0)) AS workout_minutes,
    sum(coalesce(flat_strain, scored_strain, 0)) AS workout_strain_sum,
    sum(coalesce(flat_kj, scored_kj, 0)) AS workout_kj_sum,
    avg(avg_hr) AS workout_avg_hr_mean,
    max(max_hr) AS workout_max_hr_max
FROM (
    -- include parts/current_copies
)
WHERE endpoint = 'workout' AND date IS NOT NULL
GROUP BY user_id, date

-- The rows of a table named days, with their flags.
SELECT *,
    flag_low_hrv::INT + flag_high_rhr::INT + flag_low_sleep::INT >= 2 AS flag_fatigue_red,
    flag_low_hrv OR flag_high_rhr OR flag_low_sleep AS flag_fatigue_yellow
FROM (
    SELECT *,
        coalesce(count(hrv_rmssd_milli) OVER recent >= 5
            AND hrv_rmssd_milli < 0.9 * avg(hrv_rmssd_milli) OVER recent, false) AS flag_low_hrv,
        coalesce(count(resting_hr) OVER recent >= 5
            AND resting_hr > avg(resting_hr) OVER recent + 3, false) AS flag_high_rhr,
        coalesce(sleep_asleep_hours_est < 6.5, false) AS flag_low_sleep,
        coalesce(cycle_strain >= 14, false) AS flag_high_strain
    FROM days
    WINDOW recent AS (PARTITION BY user_id ORDER BY date ROWS 13 PRECEDING)
)

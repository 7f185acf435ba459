-- uses: backlog
SELECT load_date, count(*) FILTER (is_accepted) AS rows_loaded_to_silver,
       count(*) FILTER (NOT is_accepted) AS rows_to_dead_letter, count(*) FILTER (seen) AS rows_seen_previously,
       rows_to_dead_letter / count(*) AS reject_rate
FROM backlog
GROUP BY load_date

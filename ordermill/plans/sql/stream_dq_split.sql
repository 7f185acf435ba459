-- uses: from_scratch
SELECT load_date, source_file, count(*) FILTER (is_accepted) AS accepted, count(*) FILTER (NOT is_accepted) AS rejected,
       count(*) FILTER (copy_rank > 1) AS duplicates_in_load, count(*) FILTER (seen) AS seen_previously,
       count(*) FILTER (is_accepted AND len(dq_flags) > 0) AS flagged, coalesce(sum(revenue) FILTER (is_accepted), 0) AS revenue
FROM from_scratch
GROUP BY ALL

-- uses: rejection_reasons
SELECT reason, count(*) AS count_rejected, rank() OVER (ORDER BY count(*) DESC) AS reason_rank
FROM rejection_reasons
WHERE load_date >= DATE '2026-08-13'
GROUP BY reason

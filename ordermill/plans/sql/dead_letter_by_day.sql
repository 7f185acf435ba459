-- uses: rejection_reasons
SELECT load_date, reason, count(*) AS count_rejected FROM rejection_reasons WHERE load_date >= DATE '2026-08-13' GROUP BY ALL

-- uses: tagged
-- Tagged rows after screening screened_dates in ascending order against history.
WITH against_history AS (
    SELECT *, EXISTS (
        SELECT 1 FROM history h
        WHERE h.order_id = t.order_id
          AND (h.load_date > t.load_date OR h.load_date NOT IN (SELECT load_date FROM screened_dates))
    ) AS held
    FROM tagged t
), decided AS (
    SELECT *, held OR EXISTS (
        SELECT 1 FROM against_history e
        WHERE e.order_id = t.order_id AND e.load_date < t.load_date AND len(e.own_reasons) = 0 AND NOT e.held
    ) AS seen
    FROM against_history t
)
SELECT *, if(seen, list_append(own_reasons, 'duplicate_order_id_seen_previously'), own_reasons) AS failure_reasons,
       len(own_reasons) = 0 AND NOT seen AS is_accepted
FROM decided

-- uses: dead_letter_export
SELECT load_date, order_id, rejected_rows, accepted_load_date,
       CASE WHEN accepted_load_date IS NULL THEN 'lost' WHEN accepted_load_date < load_date THEN 'already_loaded'
            WHEN accepted_load_date = load_date THEN 'partly_loaded' ELSE 'recovered' END AS outcome,
       if(outcome = 'recovered', accepted_load_date - load_date, NULL) AS days_to_recover
FROM (SELECT load_date, order_id, count(*) AS rejected_rows FROM dead_letter_export WHERE order_id <> '' GROUP BY ALL)
LEFT JOIN (SELECT order_id, min(load_date) AS accepted_load_date FROM orders_silver GROUP BY ALL) USING (order_id)

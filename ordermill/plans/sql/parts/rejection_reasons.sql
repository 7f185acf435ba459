SELECT * FROM (SELECT *, unnest(failure_reasons) AS reason FROM orders_dead_letter) WHERE reason IS NOT NULL

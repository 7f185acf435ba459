-- uses: alike_customers
-- Only a customer smaller than all its matches can name a community, so the search starts from those.
WITH RECURSIVE reach AS (
    SELECT shipping_state, customer_id, customer_id AS origin FROM alike_customers
    GROUP BY shipping_state, customer_id HAVING customer_id < min(match_id)
    UNION
    SELECT shipping_state, match_id, origin FROM reach JOIN alike_customers USING (shipping_state, customer_id)
    WHERE origin < match_id
)
SELECT *, count(*) OVER (PARTITION BY shipping_state, community_id) AS community_size
FROM (SELECT shipping_state, customer_id, min(origin) AS community_id FROM reach GROUP BY ALL)

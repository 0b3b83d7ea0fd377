SELECT * EXCLUDE (arrived_at, flow_type, remark, product_row_id, customer_row_id, place, pairings),
       pairings - 1 AS pairings_beaten
FROM ({{default_pairings}})
WHERE place = 1

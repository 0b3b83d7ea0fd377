SELECT * EXCLUDE (arrived_at, product_row_id, customer_row_id, place, pairings)
FROM ({{default_pairings}})
WHERE place = 1 AND rejection_reason IS NOT NULL

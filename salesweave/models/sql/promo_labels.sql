-- The promotion model's rows without its probability.
SELECT provider, retailer, upc, week, bool_or(promo_flag) AS known_promo, age < 13 AS is_test
FROM ({{aged_history}})
GROUP BY ALL

-- The default run's curated rows, had it used the corrected masters.
WITH product_master AS (FROM product_master_corrected), customer_master AS (FROM customer_master_corrected)
SELECT * FROM ({{weekly_run_curated}})

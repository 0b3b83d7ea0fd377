SELECT * EXCLUDE market_share FROM ({{weekly_run_curated}})

WITH RECURSIVE feed_rows AS (SELECT * FROM ({{harmonize_feeds}}) WHERE __source = 'internal'),
products AS ({{clean_products}}), customers AS ({{clean_customers}}),
counted AS (
    SELECT *, date_trunc('week', retail_week_start)::DATE AS week
    FROM ({{ranked_pairings}})
    WHERE place = 1 AND rejection_reason IS NULL AND flow_type IN ('sell_in', 'sell_out')
    QUALIFY row_number() OVER (PARTITION BY flow_type, week, upc, retailer, banner, region, channel
                               ORDER BY arrived_at DESC, row_id DESC) = 1
), weeks AS MATERIALIZED (
    SELECT retailer, upc, week, sum(if(flow_type = 'sell_in', units, 0)) AS sell_in_units,
           sum(if(flow_type = 'sell_out', units, 0)) AS sell_out_units,
           row_number() OVER (PARTITION BY retailer, upc ORDER BY week) AS step
    FROM counted
    GROUP BY retailer, upc, week
), ledger AS (
    SELECT *, sell_in_units - sell_out_units AS balance FROM weeks WHERE step = 1
    UNION ALL
    SELECT w.*, greatest(l.balance, 0) + w.sell_in_units - w.sell_out_units
    FROM ledger l JOIN weeks w ON w.retailer = l.retailer AND w.upc = l.upc AND w.step = l.step + 1
)
SELECT * EXCLUDE (step, balance), if(balance < 0, 0, balance) AS closing_stock,
       if(balance < 0, -balance, 0) AS shortfall_units
FROM ledger

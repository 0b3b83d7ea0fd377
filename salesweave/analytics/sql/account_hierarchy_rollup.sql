WITH RECURSIVE listed AS (
    SELECT retailer, first(parent_customer ORDER BY row_id) AS parent
    FROM ({{clean_customers}})
    WHERE retailer IS NOT NULL
    GROUP BY retailer
), accounts AS MATERIALIZED (
    SELECT retailer, if(parent != retailer AND parent IN (SELECT retailer FROM listed), parent, NULL) AS parent,
           (SELECT coalesce(sum(net_sales), 0) FROM sales_history h WHERE h.retailer = listed.retailer) AS sales
    FROM listed
), rooted AS (
    SELECT retailer, sales, [retailer] AS path FROM accounts WHERE parent IS NULL
    UNION ALL
    SELECT a.retailer, a.sales, list_append(r.path, a.retailer) FROM rooted r JOIN accounts a ON a.parent = r.retailer
), trees AS (
    SELECT retailer, sum(sales) AS sales FROM (SELECT unnest(path) AS retailer, sales FROM rooted) GROUP BY retailer
)
SELECT retailer, path[1] AS top_owner, (len(path) - 1)::INT AS depth, accounts.sales::DOUBLE AS own_sales,
       trees.sales::DOUBLE AS tree_sales
FROM accounts LEFT JOIN rooted USING (retailer) LEFT JOIN trees USING (retailer)

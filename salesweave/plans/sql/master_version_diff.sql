WITH versions AS (
    SELECT *, false AS is_new FROM ({{master_rows}})
    UNION ALL
    SELECT *, true FROM (
        WITH product_master AS (FROM product_master_corrected), customer_master AS (FROM customer_master_corrected)
        SELECT * FROM ({{master_rows}})
    )
),
keys AS (
    SELECT master, master_key, names,
           coalesce(list(cells ORDER BY row_id) FILTER (NOT is_new), []) AS before,
           coalesce(list(cells ORDER BY row_id) FILTER (is_new), []) AS after
    FROM (SELECT master, master_key, names, is_new, cells, min(row_id) AS row_id FROM versions GROUP BY ALL)
    GROUP BY ALL
),
usage AS (
    SELECT master, master_key, count(*) AS feed_rows, count(*) FILTER (list_count(cells) < len(cells)) AS gap_rows
    FROM ({{reported_attributes}})
    GROUP BY ALL
)
SELECT k.master, k.master_key,
       CASE WHEN before = [] THEN 'added' WHEN after = [] THEN 'removed' ELSE 'changed' END AS change,
       array_to_string([name FOR name, n IN names IF list_sort(list_distinct([v[n] FOR v IN before]))
                                                     != list_sort(list_distinct([v[n] FOR v IN after]))], ',')
           AS changed_columns,
       coalesce(feed_rows, 0) AS feed_rows, coalesce(gap_rows, 0) AS gap_rows
FROM keys k LEFT JOIN usage u ON k.master = u.master AND k.master_key IS NOT DISTINCT FROM u.master_key
WHERE before IS DISTINCT FROM after

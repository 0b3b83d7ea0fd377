WITH listed AS (
    SELECT master, master_key, attribute, first(cell ORDER BY row_id) FILTER (cell IS NOT NULL) AS own
    FROM (SELECT *, unnest(names) AS attribute, unnest(cells) AS cell FROM ({{master_rows}}))
    WHERE master_key IS NOT NULL
    GROUP BY ALL
),
votes AS (
    SELECT master, master_key, attribute, cell, count(*) AS votes
    FROM (SELECT *, unnest(names) AS attribute, unnest(cells) AS cell FROM ({{reported_attributes}}))
    WHERE cell IS NOT NULL
    GROUP BY ALL
),
decided AS (
    SELECT *, coalesce(own, first(cell) OVER (PARTITION BY master, master_key, attribute ORDER BY votes DESC, cell))
                  AS value
    FROM listed LEFT JOIN votes USING (master, master_key, attribute)
)
SELECT master, master_key, attribute, value,
       CASE WHEN own IS NOT NULL THEN 'master' WHEN value IS NOT NULL THEN 'feeds' ELSE 'none' END AS origin,
       coalesce(sum(votes), 0)::BIGINT AS reporting_rows,
       coalesce(sum(votes) FILTER (cell = value), 0)::BIGINT AS agreeing_rows
FROM decided
GROUP BY ALL

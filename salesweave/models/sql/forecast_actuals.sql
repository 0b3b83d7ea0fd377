-- The demand forecast's rows without the forecast itself.
SELECT retailer, upc, latest_week - 7 * back::INT AS week, sum(if(age = back, units, 0)) AS actual_units,
       sum(if(age = 8, units, 0)) AS naive_units
FROM (SELECT *, unnest(range(8)) AS back FROM ({{aged_history}}))
GROUP BY retailer, upc, latest_week, back
HAVING bool_or(age BETWEEN 8 AND 20)

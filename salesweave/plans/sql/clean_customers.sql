-- The customer master under canonical names, with clean text.
SELECT row_id,
       nullif(trim(regexp_replace(COLUMNS(* EXCLUDE row_id), '[\x00-\x20\x7F\x{85}\p{Z}]+', ' ', 'g'), ' '), '') AS "\0"
FROM (SELECT row_id, customer_name AS retailer, retailer_banner AS banner, area AS region, sales_channel AS channel,
             parent_customer
      FROM customer_master)

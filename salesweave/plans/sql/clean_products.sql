-- The product master under canonical names, with clean text.
SELECT row_id,
       nullif(trim(regexp_replace(COLUMNS(* EXCLUDE row_id), '[\x00-\x20\x7F\x{85}\p{Z}]+', ' ', 'g'), ' '), '') AS "\0"
FROM (SELECT row_id, upc_code AS upc, prod_brand AS brand, prod_segment AS segment, prod_category AS category,
             pack_size AS packsize, gtin
      FROM product_master)

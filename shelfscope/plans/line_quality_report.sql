-- Per fiscal quarter: delivered rows, copies and each kind of defect.
SELECT fis_quarter_id,
       count(*) AS rows,
       count(*) - count(DISTINCT line_id) AS copy_rows,
       count(*) FILTER (WHERE hshd_id IS NULL) AS no_household,
       count(*) FILTER (WHERE transaction_fid IS NULL) AS no_basket,
       count(*) FILTER (WHERE store_id IS NULL) AS no_store,
       count(*) FILTER (WHERE brand IS NULL) AS no_brand,
       count(*) FILTER (WHERE category IS NULL) AS no_category,
       count(*) FILTER (WHERE net_spend_amt IS NULL) AS no_spend,
       count(*) FILTER (WHERE item_qty IS NULL) AS no_qty,
       count(*) FILTER (WHERE item_qty < 0) AS return_lines,
       count(*) FILTER (WHERE item_qty = 0) AS zero_qty_lines,
       count(*) FILTER (WHERE brand IS NOT NULL
                          AND (regexp_matches(brand, '^\s|\s$') OR brand <> upper(brand))) AS untidy_brand
FROM purchase_lines
GROUP BY fis_quarter_id

-- Visits, repeating households (2+ baskets) and repeaters (3+) per brand and quarter.
WITH lines AS (
    SELECT DISTINCT * FROM purchase_lines
    WHERE hshd_id IS NOT NULL AND transaction_fid IS NOT NULL
),
rollup AS (
    SELECT hshd_id, transaction_fid, store_id, fis_week_id, fis_quarter_id,
           category, brand, converted_hshd_id,
           sum(net_spend_amt) AS spend, sum(item_qty) AS units
    FROM lines
    GROUP BY hshd_id, transaction_fid, store_id, fis_week_id, fis_quarter_id,
             category, brand, converted_hshd_id
    HAVING sum(item_qty) > 0
),
visits AS (
    SELECT category, brand, fis_quarter_id, hshd_id, count(DISTINCT transaction_fid) AS visits
    FROM rollup
    WHERE category IS NOT NULL AND brand IS NOT NULL
    GROUP BY category, brand, fis_quarter_id, hshd_id
)
SELECT category, brand, fis_quarter_id,
       sum(visits) AS visits,
       count(*) FILTER (WHERE visits > 1) AS brand_repeats,
       count(*) FILTER (WHERE visits > 2) AS brand_repeaters
FROM visits
GROUP BY category, brand, fis_quarter_id

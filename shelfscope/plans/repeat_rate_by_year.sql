-- Repeat rate per brand with the fiscal year as the period.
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
yearly AS (
    SELECT r.*, c.fis_year FROM rollup r JOIN fiscal_calendar c USING (fis_week_id)
),
visits AS (
    SELECT category, brand, fis_year, hshd_id, count(DISTINCT transaction_fid) AS visits
    FROM yearly
    WHERE category IS NOT NULL AND brand IS NOT NULL
    GROUP BY category, brand, fis_year, hshd_id
)
SELECT brand, category, fis_year,
       count(*) AS brand_hhs,
       count(*) FILTER (WHERE visits > 1) AS brand_repeats,
       count(*) FILTER (WHERE visits > 2) AS brand_repeaters,
       (count(*) FILTER (WHERE visits > 1))::DOUBLE / count(*) AS brand_repeatrate_adj
FROM visits
GROUP BY category, brand, fis_year

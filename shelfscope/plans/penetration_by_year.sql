-- Adjusted penetration with the fiscal year as the period.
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
bsw AS (
    SELECT DISTINCT brand, category, fis_year, fis_week_id, store_id
    FROM yearly WHERE brand IS NOT NULL AND category IS NOT NULL
),
hsw AS (
    SELECT DISTINCT fis_year, fis_week_id, store_id, hshd_id FROM yearly
),
reach AS (
    SELECT b.brand, b.category, b.fis_year, h.hshd_id
    FROM bsw b JOIN hsw h
      ON b.fis_year = h.fis_year AND b.fis_week_id = h.fis_week_id AND b.store_id = h.store_id
),
denom AS (
    SELECT k.brand, k.category, k.fis_year, count(DISTINCT r.hshd_id) AS tot_hhs
    FROM (SELECT DISTINCT brand, category, fis_year FROM bsw) k
    LEFT JOIN reach r USING (brand, category, fis_year)
    GROUP BY k.brand, k.category, k.fis_year
),
buyers AS (
    SELECT brand, category, fis_year, count(DISTINCT hshd_id) AS brand_hhs
    FROM yearly WHERE brand IS NOT NULL AND category IS NOT NULL
    GROUP BY brand, category, fis_year
)
SELECT d.brand, d.category, d.fis_year, b.brand_hhs, d.tot_hhs,
       b.brand_hhs::DOUBLE / nullif(d.tot_hhs, 0) AS hh_penetration
FROM denom d LEFT JOIN buyers b USING (brand, category, fis_year)

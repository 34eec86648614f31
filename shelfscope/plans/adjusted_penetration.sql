-- Brand buyers over households reached where and when the brand sold.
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
bsw AS (
    SELECT brand, category, fis_quarter_id, fis_week_id, store_id, sum(units) AS units
    FROM rollup
    WHERE brand IS NOT NULL AND category IS NOT NULL
    GROUP BY brand, category, fis_quarter_id, fis_week_id, store_id
    HAVING sum(units) > 0
),
hsw AS (
    SELECT DISTINCT fis_quarter_id, fis_week_id, store_id, hshd_id FROM rollup
),
gbsw AS (
    SELECT * FROM bsw
    WHERE category IN (SELECT category FROM brand_universe)
      AND fis_quarter_id IN (SELECT fis_quarter_id FROM brand_universe)
),
reach AS (
    SELECT b.brand, b.category, b.fis_quarter_id, h.hshd_id
    FROM gbsw b
    JOIN hsw h
      ON b.fis_quarter_id = h.fis_quarter_id AND b.fis_week_id = h.fis_week_id AND b.store_id = h.store_id
),
denom AS (
    SELECT k.brand, k.category, k.fis_quarter_id, count(DISTINCT r.hshd_id) AS tot_hhs
    FROM (SELECT DISTINCT brand, category, fis_quarter_id FROM gbsw) k
    LEFT JOIN reach r USING (brand, category, fis_quarter_id)
    GROUP BY k.brand, k.category, k.fis_quarter_id
),
buyers AS (
    SELECT brand, category, fis_quarter_id, count(DISTINCT hshd_id) AS brand_hhs
    FROM rollup WHERE brand IS NOT NULL AND category IS NOT NULL
    GROUP BY brand, category, fis_quarter_id
)
SELECT d.brand, d.category, d.fis_quarter_id, b.brand_hhs, d.tot_hhs,
       b.brand_hhs::DOUBLE / nullif(d.tot_hhs, 0) AS hh_penetration
FROM denom d LEFT JOIN buyers b USING (brand, category, fis_quarter_id)

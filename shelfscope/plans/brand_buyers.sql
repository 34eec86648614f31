-- Distinct households buying each in-scope brand per slice.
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
inp AS (
    SELECT DISTINCT r.brand, r.category, r.fis_quarter_id, r.transaction_fid, r.hshd_id
    FROM rollup r
    WHERE EXISTS (SELECT 1 FROM brand_universe u
                  WHERE u.brand = r.brand AND u.category = r.category
                    AND u.fis_quarter_id = r.fis_quarter_id)
),
hb AS (
    SELECT DISTINCT category, fis_quarter_id, hshd_id, brand FROM inp
),
buyers AS (
    SELECT category, fis_quarter_id, brand, count(DISTINCT hshd_id) AS hshd_n
    FROM inp GROUP BY category, fis_quarter_id, brand
),
cat AS (
    SELECT category, fis_quarter_id, count(DISTINCT hshd_id) AS hshd_cat
    FROM inp GROUP BY category, fis_quarter_id
),
xy AS (
    SELECT a.category, a.fis_quarter_id, a.brand AS brand_x, b.brand AS brand_y,
           count(DISTINCT a.hshd_id) AS hshd_xy
    FROM hb a
    JOIN hb b
      ON a.category = b.category AND a.fis_quarter_id = b.fis_quarter_id
     AND a.hshd_id = b.hshd_id AND a.brand <> b.brand
    GROUP BY a.category, a.fis_quarter_id, a.brand, b.brand
),
same AS (
    SELECT a.category, a.fis_quarter_id, a.brand AS brand_x, b.brand AS brand_y,
           count(DISTINCT a.hshd_id) AS hshd_same
    FROM inp a
    JOIN inp b
      ON a.category = b.category AND a.fis_quarter_id = b.fis_quarter_id
     AND a.hshd_id = b.hshd_id AND a.transaction_fid = b.transaction_fid AND a.brand <> b.brand
    GROUP BY a.category, a.fis_quarter_id, a.brand, b.brand
),
cont AS (
    SELECT xy.category, xy.fis_quarter_id, xy.brand_x, xy.brand_y, xy.hshd_xy, c.hshd_cat,
           coalesce(s.hshd_same, 0) AS hshd_same, bx.hshd_n AS hshd_x, bo.hshd_n AS hshd_y,
           xy.hshd_xy - coalesce(s.hshd_same, 0) AS hshd_diff
    FROM xy
    JOIN cat c ON c.category = xy.category AND c.fis_quarter_id = xy.fis_quarter_id
    LEFT JOIN same s
      ON s.category = xy.category AND s.fis_quarter_id = xy.fis_quarter_id
     AND s.brand_x = xy.brand_x AND s.brand_y = xy.brand_y
    JOIN buyers bx
      ON bx.category = xy.category AND bx.fis_quarter_id = xy.fis_quarter_id AND bx.brand = xy.brand_x
    JOIN buyers bo
      ON bo.category = xy.category AND bo.fis_quarter_id = xy.fis_quarter_id AND bo.brand = xy.brand_y
    WHERE xy.hshd_xy >= 1
),
expct0 AS (
    SELECT *, hshd_x::DOUBLE * hshd_y / hshd_cat AS e_xy FROM cont
),
expct AS (
    SELECT *,
           e_xy * avg(hshd_diff::DOUBLE / hshd_xy) OVER (PARTITION BY category, fis_quarter_id) AS e_diff,
           e_xy * avg(hshd_same::DOUBLE / hshd_xy) OVER (PARTITION BY category, fis_quarter_id) AS e_same
    FROM expct0
),
expp AS (
    SELECT *, hshd_diff / nullif(e_diff, 0) AS partial FROM expct
),
chi AS (
    SELECT *,
           pow(hshd_diff - e_diff, 2) / nullif(e_diff, 0) AS chi_sq,
           pow(hshd_same - e_same, 2) / nullif(e_same, 0) AS comp_chi_sq
    FROM expp
    WHERE round(partial, 12) > 1 AND hshd_xy > 1
),
tots AS (
    SELECT *,
           coalesce(sum(chi_sq) OVER (PARTITION BY category, fis_quarter_id, brand_x), 0) AS chi_sq_tot,
           coalesce(sum(comp_chi_sq) OVER (PARTITION BY category, fis_quarter_id, brand_x), 0) AS comp_chi_sq_tot
    FROM chi
),
scores AS (
    SELECT *,
           chi_sq / nullif(chi_sq_tot, 0) AS chi_sq_pct,
           1 / nullif(chi_sq / nullif(chi_sq_tot, 0), 0) AS chi_dist,
           comp_chi_sq / nullif(comp_chi_sq_tot, 0) AS comp_chi_sq_pct,
           1 / nullif(comp_chi_sq / nullif(comp_chi_sq_tot, 0), 0) AS comp_chi_dist
    FROM tots
),
grid AS (
    SELECT c.category, q.fis_quarter_id
    FROM (SELECT DISTINCT category FROM brand_universe) c
    CROSS JOIN (SELECT DISTINCT fis_quarter_id FROM brand_universe) q
)
SELECT * FROM buyers

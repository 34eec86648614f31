-- Sales, repeat rate, penetration and loyalty per brand and quarter.
WITH lines AS (
    SELECT DISTINCT * FROM purchase_lines
    WHERE hshd_id IS NOT NULL AND transaction_fid IS NOT NULL
),
grp AS (
    SELECT hshd_id, category, fis_quarter_id, brand,
           sum(net_spend_amt) AS hh_upc_spend,
           sum(item_qty) AS hh_upc_units,
           count(DISTINCT CASE WHEN item_qty > 0 THEN transaction_fid END) AS hh_upc_visits
    FROM lines
    GROUP BY hshd_id, category, fis_quarter_id, brand
),
comm AS (
    SELECT hshd_id, category, fis_quarter_id,
           count(DISTINCT CASE WHEN item_qty > 0 THEN transaction_fid END) AS hh_comm_visits
    FROM lines
    GROUP BY hshd_id, category, fis_quarter_id
),
kept AS (
    SELECT g.hshd_id, g.category, g.fis_quarter_id, g.brand, c.hh_comm_visits,
           g.hh_upc_spend, g.hh_upc_units, g.hh_upc_visits
    FROM grp g
    JOIN comm c
      ON g.hshd_id = c.hshd_id AND g.category = c.category AND g.fis_quarter_id = c.fis_quarter_id
    WHERE g.hh_upc_spend > 0 AND g.hh_upc_units > 0 AND c.hh_comm_visits >= 2
),
counted AS (
    SELECT *, count(brand) OVER (PARTITION BY hshd_id, category, fis_quarter_id) AS hh_num_upcs FROM kept
),
shares AS (
    SELECT *,
           hh_upc_spend::DOUBLE / nullif(sum(hh_upc_spend) OVER (PARTITION BY hshd_id, category, fis_quarter_id), 0) AS pct_hh_sub_spend,
           hh_upc_units::DOUBLE / nullif(sum(hh_upc_units) OVER (PARTITION BY hshd_id, category, fis_quarter_id), 0) AS pct_hh_sub_units,
           hh_upc_visits::DOUBLE / nullif(sum(hh_upc_visits) OVER (PARTITION BY hshd_id, category, fis_quarter_id), 0) AS pct_hh_sub_visits
    FROM kept
),
scored AS (
    SELECT *, pct_hh_sub_spend + pct_hh_sub_units + pct_hh_sub_visits AS rank_summ FROM shares
),
ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY hshd_id, category, fis_quarter_id ORDER BY round(rank_summ, 12) DESC) AS product_rank FROM scored
),
totals AS (
    SELECT *, sum(hh_upc_spend) OVER (PARTITION BY hshd_id, category, fis_quarter_id) AS hh_cat_spend,
              sum(hh_upc_units) OVER (PARTITION BY hshd_id, category, fis_quarter_id) AS hh_cat_units
    FROM kept
),
excl AS (
    SELECT category, fis_quarter_id, brand,
           count(*) FILTER (WHERE hh_num_upcs = 1) AS exclusive_hhs,
           count(DISTINCT hshd_id) AS total_hhs,
           (count(*) FILTER (WHERE hh_num_upcs = 1))::DOUBLE / count(DISTINCT hshd_id) AS exclusive_share
    FROM counted WHERE brand IS NOT NULL
    GROUP BY category, fis_quarter_id, brand
),
fav AS (
    SELECT category, fis_quarter_id, brand,
           sum(CASE WHEN product_rank = 1 THEN hh_upc_spend ELSE 0 END) AS upc_fav_spend,
           sum(hh_upc_spend) AS upc_tot_spend,
           sum(CASE WHEN product_rank = 1 THEN hh_upc_spend ELSE 0 END)::DOUBLE
               / nullif(sum(hh_upc_spend), 0)::DOUBLE AS fav_share_ratio
    FROM ranked WHERE brand IS NOT NULL
    GROUP BY category, fis_quarter_id, brand
),
sor AS (
    SELECT category, fis_quarter_id, brand,
           sum(hh_upc_spend)::DOUBLE / nullif(sum(hh_cat_spend), 0)::DOUBLE AS sor_revenue,
           sum(hh_upc_units)::DOUBLE / nullif(sum(hh_cat_units), 0)::DOUBLE AS sor_units
    FROM totals WHERE brand IS NOT NULL
    GROUP BY category, fis_quarter_id, brand
),
card AS (
    SELECT s.category, s.fis_quarter_id, s.brand, s.sor_revenue, s.sor_units,
           f.upc_fav_spend, f.upc_tot_spend, f.fav_share_ratio, e.exclusive_share
    FROM sor s
    JOIN fav f USING (category, fis_quarter_id, brand)
    JOIN excl e USING (category, fis_quarter_id, brand)
),
rlines AS (
    SELECT DISTINCT * FROM purchase_lines
    WHERE hshd_id IS NOT NULL AND transaction_fid IS NOT NULL
),
rollup AS (
    SELECT hshd_id, transaction_fid, store_id, fis_week_id, fis_quarter_id,
           category, brand, converted_hshd_id,
           sum(net_spend_amt) AS spend, sum(item_qty) AS units
    FROM rlines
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
reach AS (
    SELECT b.brand, b.category, b.fis_quarter_id, h.hshd_id
    FROM bsw b
    JOIN hsw h
      ON b.fis_quarter_id = h.fis_quarter_id AND b.fis_week_id = h.fis_week_id AND b.store_id = h.store_id
),
denom AS (
    SELECT k.brand, k.category, k.fis_quarter_id, count(DISTINCT r.hshd_id) AS tot_hhs
    FROM (SELECT DISTINCT brand, category, fis_quarter_id FROM bsw) k
    LEFT JOIN reach r USING (brand, category, fis_quarter_id)
    GROUP BY k.brand, k.category, k.fis_quarter_id
),
btotals AS (
    SELECT category, brand, fis_quarter_id,
           sum(spend) AS brand_spend, sum(units) AS brand_units, count(DISTINCT hshd_id) AS brand_hhs
    FROM rollup WHERE category IS NOT NULL AND brand IS NOT NULL
    GROUP BY category, brand, fis_quarter_id
),
visits AS (
    SELECT category, brand, fis_quarter_id, hshd_id, count(DISTINCT transaction_fid) AS visits
    FROM rollup WHERE category IS NOT NULL AND brand IS NOT NULL
    GROUP BY category, brand, fis_quarter_id, hshd_id
),
rates AS (
    SELECT category, brand, fis_quarter_id,
           (count(*) FILTER (WHERE visits > 1))::DOUBLE / count(*) AS brand_repeatrate_adj
    FROM visits GROUP BY category, brand, fis_quarter_id
)
SELECT t.category, t.brand, t.fis_quarter_id, t.brand_spend, t.brand_units, t.brand_hhs,
       r.brand_repeatrate_adj, d.tot_hhs, t.brand_hhs::DOUBLE / nullif(d.tot_hhs, 0) AS hh_penetration,
       c.sor_revenue, c.fav_share_ratio, c.exclusive_share
FROM btotals t
LEFT JOIN rates r USING (category, brand, fis_quarter_id)
LEFT JOIN denom d USING (category, brand, fis_quarter_id)
LEFT JOIN card c USING (category, brand, fis_quarter_id)

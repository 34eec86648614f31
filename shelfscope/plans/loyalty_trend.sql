-- Quarter-on-quarter change of three loyalty metrics.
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
quarters AS (
    SELECT fis_quarter_id, lag(fis_quarter_id) OVER (ORDER BY fis_quarter_id) AS prev_quarter
    FROM (SELECT DISTINCT fis_quarter_id FROM fiscal_calendar)
)
SELECT c.category, c.fis_quarter_id, c.brand,
       c.sor_revenue, p.sor_revenue AS prev_sor_revenue, c.sor_revenue - p.sor_revenue AS delta_sor_revenue,
       c.fav_share_ratio, p.fav_share_ratio AS prev_fav_share_ratio,
       c.fav_share_ratio - p.fav_share_ratio AS delta_fav_share_ratio,
       c.exclusive_share, p.exclusive_share AS prev_exclusive_share,
       c.exclusive_share - p.exclusive_share AS delta_exclusive_share
FROM card c
LEFT JOIN quarters q ON q.fis_quarter_id = c.fis_quarter_id
LEFT JOIN card p
  ON p.category = c.category AND p.brand = c.brand AND p.fis_quarter_id = q.prev_quarter

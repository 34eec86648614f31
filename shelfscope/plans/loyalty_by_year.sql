-- The indexed loyalty scorecard with the fiscal year as the period.
WITH lines AS (
    SELECT DISTINCT * FROM purchase_lines
    WHERE hshd_id IS NOT NULL AND transaction_fid IS NOT NULL
),
ylines AS (
    SELECT l.*, c.fis_year FROM lines l JOIN fiscal_calendar c USING (fis_week_id)
),
grp AS (
    SELECT hshd_id, category, fis_year, brand,
           sum(net_spend_amt) AS hh_upc_spend,
           sum(item_qty) AS hh_upc_units,
           count(DISTINCT CASE WHEN item_qty > 0 THEN transaction_fid END) AS hh_upc_visits
    FROM ylines
    GROUP BY hshd_id, category, fis_year, brand
),
comm AS (
    SELECT hshd_id, category, fis_year,
           count(DISTINCT CASE WHEN item_qty > 0 THEN transaction_fid END) AS hh_comm_visits
    FROM ylines
    GROUP BY hshd_id, category, fis_year
),
kept AS (
    SELECT g.hshd_id, g.category, g.fis_year, g.brand, c.hh_comm_visits,
           g.hh_upc_spend, g.hh_upc_units, g.hh_upc_visits
    FROM grp g
    JOIN comm c
      ON g.hshd_id = c.hshd_id AND g.category = c.category AND g.fis_year = c.fis_year
    WHERE g.hh_upc_spend > 0 AND g.hh_upc_units > 0 AND c.hh_comm_visits >= 2
),
counted AS (
    SELECT *, count(brand) OVER (PARTITION BY hshd_id, category, fis_year) AS hh_num_upcs FROM kept
),
shares AS (
    SELECT *,
           hh_upc_spend::DOUBLE / nullif(sum(hh_upc_spend) OVER (PARTITION BY hshd_id, category, fis_year), 0) AS pct_hh_sub_spend,
           hh_upc_units::DOUBLE / nullif(sum(hh_upc_units) OVER (PARTITION BY hshd_id, category, fis_year), 0) AS pct_hh_sub_units,
           hh_upc_visits::DOUBLE / nullif(sum(hh_upc_visits) OVER (PARTITION BY hshd_id, category, fis_year), 0) AS pct_hh_sub_visits
    FROM kept
),
scored AS (
    SELECT *, pct_hh_sub_spend + pct_hh_sub_units + pct_hh_sub_visits AS rank_summ FROM shares
),
ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY hshd_id, category, fis_year ORDER BY round(rank_summ, 12) DESC) AS product_rank FROM scored
),
totals AS (
    SELECT *, sum(hh_upc_spend) OVER (PARTITION BY hshd_id, category, fis_year) AS hh_cat_spend,
              sum(hh_upc_units) OVER (PARTITION BY hshd_id, category, fis_year) AS hh_cat_units
    FROM kept
),
excl AS (
    SELECT category, fis_year, brand,
           count(*) FILTER (WHERE hh_num_upcs = 1) AS exclusive_hhs,
           count(DISTINCT hshd_id) AS total_hhs,
           (count(*) FILTER (WHERE hh_num_upcs = 1))::DOUBLE / count(DISTINCT hshd_id) AS exclusive_share
    FROM counted WHERE brand IS NOT NULL
    GROUP BY category, fis_year, brand
),
fav AS (
    SELECT category, fis_year, brand,
           sum(CASE WHEN product_rank = 1 THEN hh_upc_spend ELSE 0 END) AS upc_fav_spend,
           sum(hh_upc_spend) AS upc_tot_spend,
           sum(CASE WHEN product_rank = 1 THEN hh_upc_spend ELSE 0 END)::DOUBLE
               / nullif(sum(hh_upc_spend), 0)::DOUBLE AS fav_share_ratio
    FROM ranked WHERE brand IS NOT NULL
    GROUP BY category, fis_year, brand
),
sor AS (
    SELECT category, fis_year, brand,
           sum(hh_upc_spend)::DOUBLE / nullif(sum(hh_cat_spend), 0)::DOUBLE AS sor_revenue,
           sum(hh_upc_units)::DOUBLE / nullif(sum(hh_cat_units), 0)::DOUBLE AS sor_units
    FROM totals WHERE brand IS NOT NULL
    GROUP BY category, fis_year, brand
),
card AS (
    SELECT s.category, s.fis_year, s.brand, s.sor_revenue, s.sor_units,
           f.upc_fav_spend, f.upc_tot_spend, f.fav_share_ratio, e.exclusive_share
    FROM sor s
    JOIN fav f USING (category, fis_year, brand)
    JOIN excl e USING (category, fis_year, brand)
),
avgs AS (
    SELECT *,
           avg(sor_revenue) OVER (PARTITION BY category, fis_year) AS avg_sor_revenue,
           avg(sor_units) OVER (PARTITION BY category, fis_year) AS avg_sor_units,
           avg(fav_share_ratio) OVER (PARTITION BY category, fis_year) AS avg_fav_share_ratio,
           avg(exclusive_share) OVER (PARTITION BY category, fis_year) AS avg_exclusive_share
    FROM card
)
SELECT category, fis_year, brand, sor_revenue, sor_units, upc_fav_spend, upc_tot_spend,
       fav_share_ratio, exclusive_share,
       avg_sor_revenue, avg_sor_units, avg_fav_share_ratio, avg_exclusive_share,
       sor_revenue / nullif(avg_sor_revenue, 0) AS ind_sor_revenue,
       sor_units / nullif(avg_sor_units, 0) AS ind_sor_units,
       fav_share_ratio / nullif(avg_fav_share_ratio, 0) AS ind_fav_share_ratio,
       exclusive_share / nullif(avg_exclusive_share, 0) AS ind_exclusive_share
FROM avgs

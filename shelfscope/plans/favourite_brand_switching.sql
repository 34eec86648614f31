-- Households whose favourite brand changed between consecutive fiscal quarters.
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
favs AS (
    SELECT DISTINCT hshd_id, category, fis_quarter_id, brand
    FROM ranked WHERE product_rank = 1 AND brand IS NOT NULL
),
quarters AS (
    SELECT fis_quarter_id, lag(fis_quarter_id) OVER (ORDER BY fis_quarter_id) AS prev_quarter
    FROM (SELECT DISTINCT fis_quarter_id FROM fiscal_calendar)
),
pairs AS (
    SELECT DISTINCT n.hshd_id, n.category, n.fis_quarter_id, b.brand AS from_brand, n.brand AS to_brand
    FROM favs n
    JOIN quarters q ON q.fis_quarter_id = n.fis_quarter_id
    JOIN favs b ON b.hshd_id = n.hshd_id AND b.category = n.category AND b.fis_quarter_id = q.prev_quarter
    WHERE NOT EXISTS (SELECT 1 FROM favs x WHERE x.hshd_id = n.hshd_id AND x.category = n.category
                        AND x.fis_quarter_id = q.prev_quarter AND x.brand = n.brand)
      AND NOT EXISTS (SELECT 1 FROM favs y WHERE y.hshd_id = n.hshd_id AND y.category = n.category
                        AND y.fis_quarter_id = n.fis_quarter_id AND y.brand = b.brand)
)
SELECT category, fis_quarter_id, from_brand, to_brand, count(DISTINCT hshd_id) AS households
FROM pairs
GROUP BY category, fis_quarter_id, from_brand, to_brand

-- Shares of the household's kept spend, units and visits, and their sum.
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
)
SELECT hshd_id, category, fis_quarter_id, brand, hh_upc_spend,
       pct_hh_sub_spend, pct_hh_sub_units, pct_hh_sub_visits, rank_summ
FROM scored WHERE brand IS NOT NULL

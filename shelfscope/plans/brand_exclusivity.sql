-- Share of a brand's households that kept no other brand.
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
excl AS (
    SELECT category, fis_quarter_id, brand,
           count(*) FILTER (WHERE hh_num_upcs = 1) AS exclusive_hhs,
           count(DISTINCT hshd_id) AS total_hhs,
           (count(*) FILTER (WHERE hh_num_upcs = 1))::DOUBLE / count(DISTINCT hshd_id) AS exclusive_share
    FROM counted WHERE brand IS NOT NULL
    GROUP BY category, fis_quarter_id, brand
)
SELECT * FROM excl

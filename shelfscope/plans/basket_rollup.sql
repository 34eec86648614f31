-- Basket rollup: usable lines once per line_id, netted per basket and brand.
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
)
SELECT * FROM rollup

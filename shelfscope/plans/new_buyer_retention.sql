-- New buyers of each brand by first quarter, and how many of them buy it in each later quarter.
WITH quarters AS (
    SELECT fis_quarter_id, row_number() OVER (ORDER BY min(week_start), fis_quarter_id) AS n
    FROM fiscal_calendar GROUP BY fis_quarter_id
),
bought AS (
    SELECT DISTINCT r.category, r.brand, r.hshd_id, q.n
    FROM {basket_rollup} r JOIN quarters q USING (fis_quarter_id)
    WHERE r.category IS NOT NULL AND r.brand IS NOT NULL
),
firsts AS (
    SELECT category, brand, hshd_id, min(n) AS first_n FROM bought GROUP BY category, brand, hshd_id
),
cohorts AS (
    SELECT category, brand, first_n, count(*) AS new_hhs FROM firsts GROUP BY category, brand, first_n
),
active AS (
    SELECT f.category, f.brand, f.first_n, b.n, count(*) AS hhs
    FROM firsts f JOIN bought b USING (category, brand, hshd_id)
    GROUP BY f.category, f.brand, f.first_n, b.n
)
SELECT c.category, c.brand, q1.fis_quarter_id AS first_quarter_id, (q.n - c.first_n)::INT AS quarters_since,
       c.new_hhs, coalesce(a.hhs, 0) AS active_hhs, coalesce(a.hhs, 0)::DOUBLE / c.new_hhs AS retention
FROM cohorts c
JOIN quarters q1 ON q1.n = c.first_n
JOIN quarters q ON q.n >= c.first_n
LEFT JOIN active a ON a.category = c.category AND a.brand = c.brand AND a.first_n = c.first_n AND a.n = q.n

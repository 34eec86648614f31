-- Stores selling a category but not an in-scope brand of it, per fiscal year.
WITH known AS (
    SELECT r.category, r.brand, c.fis_year, r.store_id, r.spend
    FROM {basket_rollup} r JOIN fiscal_calendar c USING (fis_week_id)
    WHERE r.category IS NOT NULL AND r.store_id IS NOT NULL
),
stores AS (
    SELECT category, fis_year, store_id, coalesce(sum(spend), 0) AS category_spend FROM known GROUP BY ALL
),
sold AS (
    SELECT category, brand, fis_year, store_id, coalesce(sum(spend), 0) AS brand_spend
    FROM known WHERE brand IS NOT NULL GROUP BY category, brand, fis_year, store_id
),
shares AS (
    SELECT b.category, b.brand, b.fis_year, sum(b.brand_spend)::DOUBLE / nullif(sum(s.category_spend), 0)::DOUBLE AS brand_share
    FROM sold b JOIN stores s USING (category, fis_year, store_id)
    WHERE EXISTS (SELECT 1 FROM brand_universe u WHERE u.brand = b.brand AND u.category = b.category)
    GROUP BY b.category, b.brand, b.fis_year
)
SELECT h.category, h.brand, h.fis_year, s.store_id, s.category_spend, h.brand_share, s.category_spend::DOUBLE * h.brand_share AS expected_spend
FROM shares h JOIN stores s USING (category, fis_year)
WHERE NOT EXISTS (SELECT 1 FROM sold b WHERE b.category = h.category AND b.brand = h.brand
                  AND b.fis_year = h.fis_year AND b.store_id = s.store_id)

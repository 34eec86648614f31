-- Each brand's sales, split into what is lost with its exclusive buyers and what moves to its substitutes.
WITH spent AS (
    SELECT h.category, h.fis_quarter_id, h.brand, sum(h.hh_upc_spend)::DOUBLE AS s,
           coalesce(sum(h.hh_upc_spend) FILTER (WHERE h.hh_num_upcs = 1), 0)::DOUBLE AS e
    FROM {household_brand_count} h
    WHERE EXISTS (SELECT 1 FROM brand_universe u
                  WHERE u.brand = h.brand AND u.category = h.category AND u.fis_quarter_id = h.fis_quarter_id)
    GROUP BY h.category, h.fis_quarter_id, h.brand
),
scores AS (
    SELECT category, fis_quarter_id, brand_x AS brand, brand_y, chi_sq_pct
    FROM {substitution_scores} WHERE brand_x IS NOT NULL
),
parts AS (
    SELECT s.category, s.fis_quarter_id, s.brand, x.brand_y AS receiving_brand, (s.s - s.e) * x.chi_sq_pct AS expected_spend, s.s
    FROM spent s JOIN scores x USING (category, fis_quarter_id, brand)
    UNION ALL
    SELECT s.category, s.fis_quarter_id, s.brand, NULL,
           CASE WHEN EXISTS (SELECT 1 FROM scores x WHERE x.category = s.category AND x.fis_quarter_id = s.fis_quarter_id AND x.brand = s.brand)
                THEN s.e ELSE s.s END, s.s
    FROM spent s
)
SELECT category, fis_quarter_id, brand, receiving_brand, expected_spend, expected_spend / s AS spend_share FROM parts

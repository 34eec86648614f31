-- Brands eligible for growth scoring.
WITH market AS (
    SELECT brand, coalesce(sum(total_us_sales), 0.0) AS total_us_sales
    FROM market_sales WHERE brand IS NOT NULL GROUP BY brand
),
cohort0 AS (
    SELECT f.*, m.total_us_sales
    FROM brand_features f JOIN market m ON m.brand = f.brand
    WHERE f.preperiod_sps > 0 AND f.numstores > 25 AND f.is_private_label = 0
      AND m.total_us_sales <= 100000000
),
cohort AS (
    SELECT brand, category, coalesce(department, '0') AS department,
           coalesce(numstores, 0) AS numstores,
           coalesce(is_private_label, 0) AS is_private_label,
           coalesce(preperiod_sps, 0) AS preperiod_sps,
           coalesce(preperiod_sales, 0) AS preperiod_sales,
           coalesce(target_sales, 0) AS target_sales,
           coalesce(target_cagr_sales, 0) AS target_cagr_sales,
           coalesce(f_hh_penetration, 0) AS f_hh_penetration,
           coalesce(f_repeat_rate, 0) AS f_repeat_rate,
           coalesce(f_sor_revenue, 0) AS f_sor_revenue,
           coalesce(f_price_index, 0) AS f_price_index,
           coalesce(f_promo_share, 0) AS f_promo_share,
           coalesce(f_distribution_growth, 0) AS f_distribution_growth,
           coalesce(total_us_sales, 0) AS total_us_sales
    FROM cohort0
)
SELECT brand, category, department, numstores, is_private_label, preperiod_sps, preperiod_sales, target_sales, target_cagr_sales, f_hh_penetration, f_repeat_rate, f_sor_revenue, f_price_index, f_promo_share, f_distribution_growth, total_us_sales FROM cohort

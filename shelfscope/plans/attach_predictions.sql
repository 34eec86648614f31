-- Stored model scores joined to the scored cohort.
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
),
zs0 AS (
    SELECT *, target_sales - preperiod_sales AS target_sales_diff FROM cohort
),
stats AS (
    SELECT avg(target_cagr_sales) AS m_cagr, stddev_pop(target_cagr_sales) AS s_cagr,
           avg(preperiod_sales) AS m_pyr, stddev_pop(preperiod_sales) AS s_pyr,
           avg(target_sales) AS m_fyr3, stddev_pop(target_sales) AS s_fyr3,
           avg(target_sales_diff) AS m_diff, stddev_pop(target_sales_diff) AS s_diff
    FROM zs0
),
zs AS (
    SELECT z.*,
           (target_cagr_sales - m_cagr) / nullif(s_cagr, 0) AS std_cagr_yr3,
           (preperiod_sales - m_pyr) / nullif(s_pyr, 0) AS std_pyr,
           (target_sales - m_fyr3) / nullif(s_fyr3, 0) AS std_fyr3,
           (target_sales_diff - m_diff) / nullif(s_diff, 0) AS std_fyr3diff
    FROM zs0 z CROSS JOIN stats
),
sc AS (
    SELECT *,
           CASE WHEN round(std_cagr_yr3, 12) = 0 THEN std_fyr3diff
                ELSE 0.5 * std_fyr3diff + 0.5 * std_cagr_yr3 END AS actual_score
    FROM zs WHERE std_cagr_yr3 IS NOT NULL
)
SELECT s.brand, s.category, p.model_id, s.actual_score, p.predicted_score
FROM sc s JOIN predictions p ON p.brand = s.brand AND p.category = s.category

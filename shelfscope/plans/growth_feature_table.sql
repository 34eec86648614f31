-- Features of the first fiscal year and outcomes of the last, per brand and category.
WITH years AS (
    SELECT min(fis_year) AS pre, max(fis_year) AS target FROM fiscal_calendar
),
yearly AS (
    SELECT r.brand, r.category, r.store_id, r.spend, c.fis_year = y.pre AS is_pre, c.fis_year = y.target AS is_target
    FROM {basket_rollup} r JOIN fiscal_calendar c USING (fis_week_id) CROSS JOIN years y
    WHERE r.brand IS NOT NULL AND r.category IS NOT NULL
),
sales AS (
    SELECT brand, category, count(DISTINCT store_id) FILTER (WHERE is_pre) AS numstores,
           coalesce(sum(spend) FILTER (WHERE is_pre), 0)::DOUBLE AS preperiod_sales,
           coalesce(sum(spend) FILTER (WHERE is_target), 0)::DOUBLE AS target_sales
    FROM yearly GROUP BY brand, category HAVING bool_or(is_pre)
)
SELECT s.brand, s.category, s.numstores, s.preperiod_sales / nullif(s.numstores, 0) AS preperiod_sps,
       s.preperiod_sales, s.target_sales,
       CASE WHEN s.preperiod_sales > 0 AND s.target_sales > 0
            THEN pow(s.target_sales / s.preperiod_sales, 1.0 / (y.target - y.pre)) - 1 END AS target_cagr_sales,
       p.hh_penetration AS f_hh_penetration, r.brand_repeatrate_adj AS f_repeat_rate, l.sor_revenue AS f_sor_revenue
FROM sales s CROSS JOIN years y
LEFT JOIN {penetration_by_year} p ON p.brand = s.brand AND p.category = s.category AND p.fis_year = y.pre
LEFT JOIN {repeat_rate_by_year} r ON r.brand = s.brand AND r.category = s.category AND r.fis_year = y.pre
LEFT JOIN {loyalty_by_year} l ON l.brand = s.brand AND l.category = s.category AND l.fis_year = y.pre

-- Overall accuracy and error rate.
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
),
rk AS (
    SELECT s.*,
           CAST(row_number() OVER ( ORDER BY round(s.actual_score, 12) DESC NULLS LAST, s.category, s.brand) AS INTEGER) AS actual_rank,
           CAST(CASE WHEN count(*) OVER () = 1 THEN 1
                ELSE 6 - greatest(1, ceil(5.0 * (SELECT count(*) FROM sc s2
                                                 WHERE round(s2.actual_score, 12) < round(s.actual_score, 12))
                                          / (count(*) OVER () - 1))) END AS INTEGER) AS actual_decile,
           CAST(dense_rank() OVER (PARTITION BY category ORDER BY round(s.actual_score, 12) DESC NULLS LAST) AS INTEGER) AS actual_category_rank
    FROM sc s
),
cut AS (
    SELECT CAST(round_even(1 + 0.25 * (count(*) - 1), 0) AS INTEGER) AS qcut FROM rk
),
pr AS (
    SELECT r.*, p.model_id, p.predicted_score
    FROM rk r JOIN predictions p ON p.brand = r.brand AND p.category = r.category AND p.model_id = 'growth_m1'
),
prk AS (
    SELECT s.*,
           CAST(row_number() OVER ( ORDER BY round(s.predicted_score, 12) DESC NULLS LAST, s.category, s.brand) AS INTEGER) AS pred_rank,
           CAST(CASE WHEN count(*) OVER () = 1 THEN 1
                ELSE 6 - greatest(1, ceil(5.0 * (SELECT count(*) FROM pr s2
                                                 WHERE round(s2.predicted_score, 12) < round(s.predicted_score, 12))
                                          / (count(*) OVER () - 1))) END AS INTEGER) AS pred_decile,
           CAST(dense_rank() OVER (PARTITION BY category ORDER BY round(s.predicted_score, 12) DESC NULLS LAST) AS INTEGER) AS pred_category_rank
    FROM pr s
),
val AS (
    SELECT prk.*, cut.qcut,
           CAST(actual_rank <= qcut AS INTEGER) AS actual_winner,
           CAST(pred_rank <= qcut AS INTEGER) AS predicted_winner
    FROM prk CROSS JOIN cut
),
conf AS (
    SELECT count(*) FILTER (WHERE predicted_winner = 1 AND actual_winner = 1) AS tp,
           count(*) FILTER (WHERE predicted_winner = 0 AND actual_winner = 0) AS tn,
           count(*) FILTER (WHERE predicted_winner = 1 AND actual_winner = 0) AS fp,
           count(*) FILTER (WHERE predicted_winner = 0 AND actual_winner = 1) AS fn,
           count(*) AS n
    FROM val
)
SELECT 'Overall Accuracy Rate' AS classification, CAST(tp + tn AS BIGINT) AS value, CAST(n AS BIGINT) AS total,
       (tp + tn)::DOUBLE / nullif(n, 0) AS percentage FROM conf
UNION ALL
SELECT 'Overall Error Rate' AS classification, CAST(fp + fn AS BIGINT) AS value, CAST(n AS BIGINT) AS total,
       (fp + fn)::DOUBLE / nullif(n, 0) AS percentage FROM conf

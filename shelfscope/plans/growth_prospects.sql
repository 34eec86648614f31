-- Predicted winners with their figures of the latest quarter and their closest substitute.
WITH latest AS (
    SELECT fis_quarter_id FROM fiscal_calendar ORDER BY week_start DESC, fis_quarter_id DESC LIMIT 1
)
SELECT m.pred_rank, m.category, m.brand, m.predicted_score, k.brand_spend, k.brand_hhs, k.brand_repeatrate_adj,
       k.hh_penetration, k.sor_revenue, k.exclusive_share, t.brand_y AS closest_rival
FROM {model_score_ranking} m CROSS JOIN latest l
LEFT JOIN {brand_kpi_panel} k
  ON k.category = m.category AND k.brand = m.brand AND k.fis_quarter_id = l.fis_quarter_id
LEFT JOIN {top_substitutes} t
  ON t.category = m.category AND t.brand_x = m.brand AND t.fis_quarter_id = l.fis_quarter_id AND t.substitute_rank = 1
WHERE m.model_id = 'growth_m1' AND m.predicted_winner = 1
ORDER BY m.pred_rank

"""Every query returns the columns and types that its readers rely on."""

import importlib
import os

import pytest

from tests.conftest import data_root

#: Module, query, and its columns with their types.
TYPES = [
    ("lines", "lines_ingest", "line_id bigint, hshd_id bigint, transaction_fid bigint, store_id bigint, fis_week_id bigint, fis_quarter_id bigint, category string, brand string, converted_hshd_id bigint, net_spend_amt decimal(18,4), item_qty bigint, txn_ts timestamp, loaded_at timestamp"),
    ("lines", "line_quality_report", "fis_quarter_id bigint, rows bigint, copy_rows bigint, no_household bigint, no_basket bigint, no_store bigint, no_brand bigint, no_category bigint, no_spend bigint, no_qty bigint, return_lines bigint, zero_qty_lines bigint, untidy_brand bigint"),
    ("lines", "late_lines_report", "fis_quarter_id bigint, lines bigint, late_lines bigint, late_spend decimal(28,4), max_delay_days int"),
    ("repeat", "basket_rollup", "hshd_id bigint, transaction_fid bigint, store_id bigint, fis_week_id bigint, fis_quarter_id bigint, category string, brand string, converted_hshd_id bigint, spend decimal(28,4), units bigint"),
    ("repeat", "brand_totals", "category string, brand string, fis_quarter_id bigint, brand_spend decimal(38,4), brand_units bigint, brand_hhs bigint"),
    ("repeat", "household_visits", "category string, brand string, fis_quarter_id bigint, hshd_id bigint, visits bigint"),
    ("repeat", "repeat_counts", "category string, brand string, fis_quarter_id bigint, visits bigint, brand_repeats bigint, brand_repeaters bigint"),
    ("repeat", "repeat_rate", "brand string, category string, fis_quarter_id bigint, brand_hhs bigint, brand_repeats bigint, brand_repeaters bigint, brand_repeatrate_adj double"),
    ("repeat", "repeat_rate_by_year", "brand string, category string, fis_year int, brand_hhs bigint, brand_repeats bigint, brand_repeaters bigint, brand_repeatrate_adj double"),
    ("loyalty", "household_brand_summary", "hshd_id bigint, category string, fis_quarter_id bigint, brand string, hh_comm_visits bigint, hh_upc_spend decimal(28,4), hh_upc_units bigint, hh_upc_visits bigint"),
    ("loyalty", "household_brand_count", "hshd_id bigint, category string, fis_quarter_id bigint, brand string, hh_upc_spend decimal(28,4), hh_upc_units bigint, hh_num_upcs bigint"),
    ("loyalty", "brand_exclusivity", "category string, fis_quarter_id bigint, brand string, exclusive_hhs bigint, total_hhs bigint, exclusive_share double"),
    ("loyalty", "engagement_shares", "hshd_id bigint, category string, fis_quarter_id bigint, brand string, hh_upc_spend decimal(28,4), pct_hh_sub_spend double, pct_hh_sub_units double, pct_hh_sub_visits double, rank_summ double"),
    ("loyalty", "household_brand_rank", "hshd_id bigint, category string, fis_quarter_id bigint, brand string, hh_upc_spend decimal(28,4), product_rank int"),
    ("loyalty", "favorite_share", "category string, fis_quarter_id bigint, brand string, upc_fav_spend decimal(38,4), upc_tot_spend decimal(38,4), fav_share_ratio double"),
    ("loyalty", "household_category_totals", "hshd_id bigint, category string, fis_quarter_id bigint, brand string, hh_upc_spend decimal(28,4), hh_upc_units bigint, hh_cat_spend decimal(38,4), hh_cat_units bigint"),
    ("loyalty", "share_of_requirements", "category string, fis_quarter_id bigint, brand string, sor_revenue double, sor_units double"),
    ("loyalty", "loyalty_scorecard", "category string, fis_quarter_id bigint, brand string, sor_revenue double, sor_units double, upc_fav_spend decimal(38,4), upc_tot_spend decimal(38,4), fav_share_ratio double, exclusive_share double"),
    ("loyalty", "loyalty_index", "category string, fis_quarter_id bigint, brand string, sor_revenue double, sor_units double, upc_fav_spend decimal(38,4), upc_tot_spend decimal(38,4), fav_share_ratio double, exclusive_share double, avg_sor_revenue double, avg_sor_units double, avg_fav_share_ratio double, avg_exclusive_share double, ind_sor_revenue double, ind_sor_units double, ind_fav_share_ratio double, ind_exclusive_share double"),
    ("loyalty", "loyalty_by_year", "category string, fis_year int, brand string, sor_revenue double, sor_units double, upc_fav_spend decimal(38,4), upc_tot_spend decimal(38,4), fav_share_ratio double, exclusive_share double, avg_sor_revenue double, avg_sor_units double, avg_fav_share_ratio double, avg_exclusive_share double, ind_sor_revenue double, ind_sor_units double, ind_fav_share_ratio double, ind_exclusive_share double"),
    ("loyalty", "loyalty_trend", "category string, fis_quarter_id bigint, brand string, sor_revenue double, prev_sor_revenue double, delta_sor_revenue double, fav_share_ratio double, prev_fav_share_ratio double, delta_fav_share_ratio double, exclusive_share double, prev_exclusive_share double, delta_exclusive_share double"),
    ("loyalty", "favourite_brand_switching", "category string, fis_quarter_id bigint, from_brand string, to_brand string, households bigint"),
    ("penetration", "brand_store_weeks", "brand string, category string, fis_quarter_id bigint, fis_week_id bigint, store_id bigint, units bigint"),
    ("penetration", "household_store_weeks", "fis_quarter_id bigint, fis_week_id bigint, store_id bigint, hshd_id bigint"),
    ("penetration", "slice_list", "category string, fis_quarter_id bigint, listed int"),
    ("penetration", "penetration_denominator", "brand string, category string, fis_quarter_id bigint, tot_hhs bigint"),
    ("penetration", "empty_penetration_slices", "category string, fis_quarter_id bigint"),
    ("penetration", "adjusted_penetration", "brand string, category string, fis_quarter_id bigint, brand_hhs bigint, tot_hhs bigint, hh_penetration double"),
    ("penetration", "brand_kpi_panel", "category string, brand string, fis_quarter_id bigint, brand_spend decimal(38,4), brand_units bigint, brand_hhs bigint, brand_repeatrate_adj double, tot_hhs bigint, hh_penetration double, sor_revenue double, fav_share_ratio double, exclusive_share double"),
    ("penetration", "penetration_by_year", "brand string, category string, fis_year int, brand_hhs bigint, tot_hhs bigint, hh_penetration double"),
    ("penetration", "approx_penetration_base", "brand string, category string, fis_quarter_id bigint, approx_tot_hhs double"),
    ("penetration", "approx_brand_buyers", "category string, brand string, fis_quarter_id bigint, approx_brand_hhs double"),
    ("penetration", "approx_category_reach", "category string, fis_quarter_id bigint, approx_hhs double"),
    ("substitution", "substitution_input", "brand string, category string, fis_quarter_id bigint, transaction_fid bigint, hshd_id bigint"),
    ("substitution", "brand_buyers", "category string, fis_quarter_id bigint, brand string, hshd_n bigint"),
    ("substitution", "category_buyers", "category string, fis_quarter_id bigint, hshd_cat bigint"),
    ("substitution", "cross_purchase_pairs", "category string, fis_quarter_id bigint, brand_x string, brand_y string, hshd_xy bigint"),
    ("substitution", "same_basket_pairs", "category string, fis_quarter_id bigint, brand_x string, brand_y string, hshd_same bigint"),
    ("substitution", "pair_contingency", "category string, fis_quarter_id bigint, brand_x string, brand_y string, hshd_xy bigint, hshd_cat bigint, hshd_same bigint, hshd_x bigint, hshd_y bigint, hshd_diff bigint"),
    ("substitution", "pair_expectations", "category string, fis_quarter_id bigint, brand_x string, brand_y string, hshd_xy bigint, hshd_cat bigint, hshd_same bigint, hshd_x bigint, hshd_y bigint, hshd_diff bigint, e_xy double, e_diff double, e_same double, partial double"),
    ("substitution", "pair_chi_square", "category string, fis_quarter_id bigint, brand_x string, brand_y string, hshd_xy bigint, hshd_cat bigint, hshd_same bigint, hshd_x bigint, hshd_y bigint, hshd_diff bigint, e_xy double, e_diff double, e_same double, partial double, chi_sq double, comp_chi_sq double"),
    ("substitution", "substitution_scores", "category string, fis_quarter_id bigint, brand_x string, brand_y string, hshd_xy bigint, hshd_cat bigint, hshd_same bigint, hshd_x bigint, hshd_y bigint, hshd_diff bigint, e_xy double, e_diff double, e_same double, partial double, chi_sq double, comp_chi_sq double, chi_sq_tot double, comp_chi_sq_tot double, chi_sq_pct double, chi_dist double, comp_chi_sq_pct double, comp_chi_dist double"),
    ("substitution", "substitution_scores_by_min_xy", "category string, fis_quarter_id bigint, brand_x string, brand_y string, hshd_xy bigint, hshd_cat bigint, hshd_same bigint, hshd_x bigint, hshd_y bigint, hshd_diff bigint, e_xy double, e_diff double, e_same double, partial double, chi_sq double, comp_chi_sq double, chi_sq_tot double, comp_chi_sq_tot double, chi_sq_pct double, chi_dist double, comp_chi_sq_pct double, comp_chi_dist double"),
    ("substitution", "empty_substitution_slices", "category string, fis_quarter_id bigint"),
    ("substitution", "top_substitutes", "category string, fis_quarter_id bigint, brand_x string, substitute_rank int, brand_y string, chi_sq_pct double, chi_dist double"),
    ("substitution", "slice_diagnostics", "category string, fis_quarter_id bigint, in_scope_brands bigint, selling_brands bigint, buying_households bigint, cobought_pairs bigint, scored_pairs bigint"),
    ("substitution", "substitute_brand_groups", "category string, fis_quarter_id bigint, brand string, group_brand string, group_size bigint"),
    ("scoring", "market_sales_by_brand", "brand string, total_us_sales double"),
    ("scoring", "brand_features_load", "brand string, category string, department string, numstores bigint, is_private_label int, preperiod_sps double, preperiod_sales double, target_sales double, target_cagr_sales double, f_hh_penetration double, f_repeat_rate double, f_sor_revenue double, f_price_index double, f_promo_share double, f_distribution_growth double"),
    ("scoring", "eligible_cohort", "brand string, category string, department string, numstores bigint, is_private_label int, preperiod_sps double, preperiod_sales double, target_sales double, target_cagr_sales double, f_hh_penetration double, f_repeat_rate double, f_sor_revenue double, f_price_index double, f_promo_share double, f_distribution_growth double, total_us_sales double"),
    ("scoring", "growth_zscores", "brand string, category string, target_sales_diff double, std_cagr_yr3 double, std_pyr double, std_fyr3 double, std_fyr3diff double"),
    ("scoring", "composite_growth_score", "brand string, category string, actual_score double"),
    ("scoring", "actual_ranking", "brand string, category string, actual_score double, actual_rank int, actual_decile int, actual_category_rank int"),
    ("scoring", "winner_flags", "brand string, category string, actual_rank int, qcut int, actual_winner int"),
    ("scoring", "size_weighted_score", "brand string, category string, size_score double, size_rank int"),
    ("scoring", "attach_predictions", "brand string, category string, model_id string, actual_score double, predicted_score double"),
    ("scoring", "linear_model_scoring", "brand string, category string, predicted_score double"),
    ("scoring", "model_score_ranking", "model_id string, brand string, category string, predicted_score double, pred_rank int, pred_decile int, pred_category_rank int, qcut int, predicted_winner int"),
    ("scoring", "validation_frame", "brand string, category string, numstores bigint, preperiod_sales double, target_sales double, target_cagr_sales double, target_sales_diff double, actual_score double, actual_rank int, actual_decile int, actual_category_rank int, qcut int, actual_winner int, predicted_score double, pred_rank int, pred_decile int, pred_category_rank int, predicted_winner int"),
    ("scoring", "growth_model_training", "brand string, category string, actual_score double, predicted_score double"),
    ("evaluation", "confusion_counts", "classification string, value bigint, total bigint, percentage double"),
    ("evaluation", "class_rates", "classification string, value bigint, total bigint, percentage double"),
    ("evaluation", "predictive_values", "classification string, value bigint, total bigint, percentage double"),
    ("evaluation", "accuracy_rates", "classification string, value bigint, total bigint, percentage double"),
    ("evaluation", "confusion_report", "classification string, value bigint, total bigint, percentage double"),
    ("evaluation", "score_correlations", "variable string, actual_score double, actual_rank double, actual_category_rank double"),
    ("evaluation", "quintile_crosstab", "predicted int, actual int, value double"),
    ("evaluation", "quintile_profile", "quintile int, brand_count bigint, avg_actual_score double, avg_target_cagr_sales double, avg_target_sales_diff double, avg_target_sales double"),
    ("evaluation", "misclassification_profile", "classification string, brand_count bigint, avg_actual_score double, avg_predicted_score double, avg_target_cagr_sales double, avg_target_sales_diff double, avg_target_sales double, avg_preperiod_sales double, avg_numstores double"),
    ("evaluation", "winner_profile", "qcut int, brand_count bigint, avg_actual_score double, avg_target_cagr_sales double, avg_target_sales_diff double, avg_target_sales double, method string"),
    ("evaluation", "model_comparison", "model_id string, classification string, value bigint, total bigint, percentage double"),
]


@pytest.mark.parametrize("module,name,types", TYPES, ids=[name for _, name, _ in TYPES])
def test_columns_and_types(spark, module, name, types):
    query = getattr(importlib.import_module(f"shelfscope.plans.{module}"), name)
    found = query(spark, os.path.join(data_root(), "sf0.001")).dtypes
    assert ", ".join(f"{column} {kind}" for column, kind in found) == types

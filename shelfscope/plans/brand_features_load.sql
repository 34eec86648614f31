-- Brand features with positive pre-period sales per store.
SELECT brand, category, department, numstores, is_private_label, preperiod_sps, preperiod_sales, target_sales, target_cagr_sales, f_hh_penetration, f_repeat_rate, f_sor_revenue, f_price_index, f_promo_share, f_distribution_growth FROM brand_features WHERE preperiod_sps > 0

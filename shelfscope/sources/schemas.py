"""Declared schemas of the input tables.

Reading with a declared schema (instead of inferring it) keeps column types
stable across deliveries and lets Spark reject files that do not match.
"""

from __future__ import annotations

from pyspark.sql import types as T

PURCHASE_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("hshd_id", T.LongType()),
        T.StructField("transaction_fid", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("fis_week_id", T.LongType()),
        T.StructField("fis_quarter_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("converted_hshd_id", T.LongType()),
        T.StructField("net_spend_amt", T.DecimalType(18, 4)),
        T.StructField("item_qty", T.LongType()),
        T.StructField("txn_ts", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

BRAND_UNIVERSE = T.StructType(
    [
        T.StructField("brand", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("fis_quarter_id", T.LongType()),
    ]
)

MODEL_FEATURES = [
    "f_hh_penetration",
    "f_repeat_rate",
    "f_sor_revenue",
    "f_price_index",
    "f_promo_share",
    "f_distribution_growth",
]

BRAND_FEATURES = T.StructType(
    [
        T.StructField("brand", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("numstores", T.LongType()),
        T.StructField("is_private_label", T.IntegerType()),
        T.StructField("preperiod_sps", T.DoubleType()),
        T.StructField("preperiod_sales", T.DoubleType()),
        T.StructField("target_sales", T.DoubleType()),
        T.StructField("target_cagr_sales", T.DoubleType()),
    ]
    + [T.StructField(name, T.DoubleType()) for name in MODEL_FEATURES]
)

MARKET_SALES = T.StructType(
    [
        T.StructField("brand", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("period_label", T.StringType()),
        T.StructField("total_us_sales", T.DoubleType()),
    ]
)

PREDICTIONS = T.StructType(
    [
        T.StructField("brand", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("model_id", T.StringType()),
        T.StructField("predicted_score", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

FISCAL_CALENDAR = T.StructType(
    [
        T.StructField("fis_week_id", T.LongType()),
        T.StructField("fis_quarter_id", T.LongType()),
        T.StructField("fis_year", T.IntegerType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("week_end", T.DateType()),
    ]
)

BY_NAME = {
    "purchase_lines": PURCHASE_LINES,
    "brand_universe": BRAND_UNIVERSE,
    "brand_features": BRAND_FEATURES,
    "market_sales": MARKET_SALES,
    "predictions": PREDICTIONS,
    "fiscal_calendar": FISCAL_CALENDAR,
}

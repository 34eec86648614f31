"""Small hand-worked input folders with known results (all rows made up for the tests)."""

import datetime as dt
import decimal
import os

from shelfscope.sources import schemas

QUARTER = 20241
WEEKS = {1: 202401, 2: 202402, 3: 202403}
SALE = dt.datetime(2024, 2, 5, 10, 0, 0)


def write_folder(spark, folder, tables):
    """Writes every input table (empty unless given) as Parquet into ``folder``."""
    for name, schema in schemas.BY_NAME.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def calendar_rows():
    rows = []
    for i in range(13):
        start = dt.date(2024, 2, 4) + dt.timedelta(days=7 * i)
        rows.append((202401 + i, QUARTER, 2024, start, start + dt.timedelta(days=6)))
    return rows


def line(line_id, hh, basket, store, week, category, brand, spend, qty):
    return (
        line_id, hh, basket, store, WEEKS[week], QUARTER, category, brand, hh,
        decimal.Decimal(str(spend)).quantize(decimal.Decimal("0.0001")), qty, SALE, SALE,
    )


# household, basket, store, week, category, brand, spend, qty
LOYALTY_REPEAT_LINES = [
    (1, 1, 1, 1, "C", "A", 10, 2),
    (1, 2, 1, 2, "C", "A", 5, 1),
    (1, 3, 1, 3, "C", "A", 5, 1),
    (2, 4, 1, 1, "C", "A", 4, 1),
    (2, 5, 2, 2, "C", "B", 4, 1),
    (3, 6, 2, 2, "C", "A", 2, 1),
    (3, 6, 2, 2, "C", "B", 9, 3),
    (3, 7, 2, 3, "C", "B", 3, 1),
    (4, 8, 1, 1, "C", "B", 6, 2),
    (5, 9, 2, 3, "C", "A", 3, 1),
    (5, 9, 2, 3, "C", "A", -3, -1),
    (5, 10, 2, 1, "C", "B", 8, 2),
    (6, 11, 1, 2, "D", "Z", 7, 1),
]


def loyalty_repeat_folder(spark, folder):
    lines = [line(i + 1, *r) for i, r in enumerate(LOYALTY_REPEAT_LINES)]
    universe = [("A", "C", QUARTER), ("B", "C", QUARTER), ("Z", "D", QUARTER)]
    return write_folder(
        spark, folder, {"purchase_lines": lines, "brand_universe": universe, "fiscal_calendar": calendar_rows()}
    )


# household -> baskets, each a list of brands
SUBSTITUTION_BASKETS = {
    1: [["A"], ["B"]],
    2: [["A"], ["B"]],
    3: [["A"], ["B"]],
    4: [["A", "B"]],
    5: [["A"], ["C"]],
    6: [["A"], ["C"]],
    7: [["B", "C"]],
    8: [["C"], ["E"]],
    9: [["D"]],
    10: [["D"]],
    11: [["D"]],
    12: [["D"]],
}


def substitution_folder(spark, folder):
    lines, basket_id, line_id = [], 100, 1
    for hh, baskets in SUBSTITUTION_BASKETS.items():
        for brands in baskets:
            basket_id += 1
            for brand in brands:
                lines.append(line(line_id, hh, basket_id, 1, 1, "S", brand, 1, 1))
                line_id += 1
    universe = [(b, "S", QUARTER) for b in "ABCDE"]
    return write_folder(
        spark, folder, {"purchase_lines": lines, "brand_universe": universe, "fiscal_calendar": calendar_rows()}
    )


# brand, category, preperiod_sales, target_sales, target_cagr_sales, predicted_score
SCORING_BRANDS = [
    ("B1", "X", 100.0, 400.0, 0.5, 0.9),
    ("B2", "X", 100.0, 250.0, 0.375, 0.4),
    ("B3", "Y", 200.0, 300.0, 0.25, 0.7),
    ("B4", "Y", 300.0, 500.0, 0.125, 0.5),
    ("B5", "X", 100.0, 100.0, 0.0, 0.1),
    ("B6", "Y", 200.0, 150.0, -0.125, 0.2),
    ("B7", "X", 400.0, 200.0, -0.25, -0.3),
]


def feature(brand, category, pre, target, cagr, stores=100, private=0, sps=1.0):
    return (brand, category, "DEPT", stores, private, sps, pre, target, cagr, 0.1, 0.2, 0.3, 1.0, 0.1, 0.0)


def scoring_folder(spark, folder):
    features = [feature(b, c, pre, tgt, cagr) for b, c, pre, tgt, cagr, _ in SCORING_BRANDS]
    market = [(b, "WEST", "CY2023", 1000.0) for b, *_ in SCORING_BRANDS]
    predictions = [(b, c, "growth_m1", p, SALE) for b, c, _, _, _, p in SCORING_BRANDS]
    # Five brands that must not enter the cohort.
    features += [
        feature("F1", "X", 100.0, 100.0, 0.0, stores=25),
        feature("F2", "X", 100.0, 100.0, 0.0, private=1),
        feature("F3", "X", 100.0, 100.0, 0.0, sps=0.0),
        feature("F4", "X", 100.0, 100.0, 0.0),
        feature("F5", "X", 100.0, 100.0, 0.0),
    ]
    market += [("F1", "WEST", "CY2023", 1.0), ("F2", "WEST", "CY2023", 1.0), ("F3", "WEST", "CY2023", 1.0)]
    market += [("F5", "WEST", "CY2023", 60_000_000.0), ("F5", "EAST", "CY2023", 40_000_001.0)]
    return write_folder(
        spark,
        folder,
        {"brand_features": features, "market_sales": market, "predictions": predictions, "fiscal_calendar": calendar_rows()},
    )

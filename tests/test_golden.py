"""Hand-worked cases with known results, including returns, ties and filtered brands."""

import pytest

from shelfscope.plans import evaluation, loyalty, penetration, repeat, scoring, substitution
from tests import golden


def _by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


@pytest.fixture(scope="module")
def case_a(spark, tmp_path_factory):
    return golden.loyalty_repeat_folder(spark, str(tmp_path_factory.mktemp("case_a")))


@pytest.fixture(scope="module")
def case_b(spark, tmp_path_factory):
    return golden.substitution_folder(spark, str(tmp_path_factory.mktemp("case_b")))


@pytest.fixture(scope="module")
def case_c(spark, tmp_path_factory):
    return golden.scoring_folder(spark, str(tmp_path_factory.mktemp("case_c")))


def test_loyalty(spark, case_a):
    assert loyalty.household_brand_summary(spark, case_a).count() == 6
    got = _by(loyalty.loyalty_index(spark, case_a), "brand")
    want = {
        "A": (0.333333, 24, 26, 0.923077, 0.619048, 0.545455, 0.872483, 0.824427, 0.96, 1.0),
        "B": (0.333333, 24, 24, 1.0, 0.8, 0.777778, 1.127517, 1.175573, 1.04, 1.0),
    }
    assert set(got) == set(want)
    for brand, values in want.items():
        r = got[brand]
        actual = (r["exclusive_share"], float(r["upc_fav_spend"]), float(r["upc_tot_spend"]), r["fav_share_ratio"],
                  r["sor_revenue"], r["sor_units"], r["ind_sor_revenue"], r["ind_sor_units"],
                  r["ind_fav_share_ratio"], r["ind_exclusive_share"])
        assert actual == pytest.approx(values, abs=1e-6), brand


def test_repeat_and_penetration(spark, case_a):
    assert repeat.basket_rollup(spark, case_a).count() == 11
    totals = _by(repeat.brand_totals(spark, case_a), "brand")
    counts = _by(repeat.repeat_counts(spark, case_a), "brand")
    rates = _by(repeat.repeat_rate(spark, case_a), "brand")
    pen = _by(penetration.adjusted_penetration(spark, case_a), "brand")
    want = {
        "A": (26, 6, 3, 5, 1, 1, 0.333333, 5, 0.6),
        "B": (30, 9, 4, 5, 1, 0, 0.25, 5, 0.8),
        "Z": (7, 1, 1, 1, 0, 0, 0.0, 2, 0.5),
    }
    for brand, values in want.items():
        actual = (float(totals[brand]["brand_spend"]), totals[brand]["brand_units"], totals[brand]["brand_hhs"],
                  counts[brand]["visits"], rates[brand]["brand_repeats"], rates[brand]["brand_repeaters"],
                  rates[brand]["brand_repeatrate_adj"], pen[brand]["tot_hhs"], pen[brand]["hh_penetration"])
        assert actual == pytest.approx(values, abs=1e-6), brand
    assert substitution.substitution_scores(spark, case_a).where("brand_x IS NOT NULL").count() == 0


def test_substitution(spark, case_b):
    assert substitution.category_buyers(spark, case_b).first()["hshd_cat"] == 12
    rows = {(r.brand_x, r.brand_y): r.asDict() for r in substitution.substitution_scores(spark, case_b).collect()}
    want = {
        ("A", "B"): (4, 1, 2.5, 1.71875, 0.78125, 1.745455, 0.955114, 0.06125, 0.770747, 1.297442, 0.089253),
        ("A", "C"): (2, 0, 2.0, 1.375, 0.625, 1.454545, 0.284091, 0.625, 0.229253, 4.362, 0.910747),
        ("B", "A"): (4, 1, 2.5, 1.71875, 0.78125, 1.745455, 0.955114, 0.06125, 1.0, 1.0, 1.0),
        ("C", "A"): (2, 0, 2.0, 1.375, 0.625, 1.454545, 0.284091, 0.625, 1.0, 1.0, 1.0),
    }
    assert set(rows) == set(want)
    fields = ["hshd_xy", "hshd_same", "e_xy", "e_diff", "e_same", "partial", "chi_sq", "comp_chi_sq",
              "chi_sq_pct", "chi_dist", "comp_chi_sq_pct"]
    for pair, values in want.items():
        assert tuple(rows[pair][f] for f in fields) == pytest.approx(values, abs=1e-3), pair
    expectations = substitution.pair_expectations(spark, case_b)
    assert expectations.count() == 8
    assert expectations.where("brand_x = 'C' AND brand_y = 'E'").first()["partial"] > 1


def test_scoring_and_evaluation(spark, case_c):
    cohort = {r.brand for r in scoring.eligible_cohort(spark, case_c).collect()}
    assert cohort == {f"B{i}" for i in range(1, 8)}
    frame = _by(scoring.validation_frame(spark, case_c), "brand")
    want = {
        "B1": (1.484904, 1, 1, 1, 1, 1, 1),
        "B2": (0.752623, 3, 2, 2, 4, 3, 2),
        "B3": (0.341863, 4, 3, 2, 2, 1, 1),
        "B4": (0.826767, 2, 1, 1, 3, 2, 2),
        "B5": (-0.479658, 5, 4, 3, 6, 5, 3),
        "B6": (-0.890418, 6, 5, 3, 5, 4, 3),
        "B7": (-1.622699, 7, 5, 4, 7, 5, 4),
    }
    for brand, values in want.items():
        r = frame[brand]
        actual = (r["actual_score"], r["actual_rank"], r["actual_decile"], r["actual_category_rank"],
                  r["pred_rank"], r["pred_decile"], r["pred_category_rank"])
        assert actual == pytest.approx(values, abs=1e-6), brand
        assert r["qcut"] == 2
    report = {r.classification: r for r in evaluation.confusion_report(spark, case_c).collect()}
    assert len(report) == 14
    assert (report["TP"].value, report["FP"].value, report["FN"].value, report["TN"].value) == (1, 1, 1, 4)
    assert report["TPR"].percentage == pytest.approx(0.5)
    assert report["TNR"].percentage == pytest.approx(0.8)
    assert report["Overall Accuracy Rate"].percentage == pytest.approx(5 / 7)
    corr = _by(evaluation.score_correlations(spark, case_c), "variable")
    assert corr["predicted_score"]["actual_score"] == pytest.approx(0.915260, abs=1e-6)
    assert corr["pred_rank"]["actual_rank"] == pytest.approx(0.857143, abs=1e-6)
    assert corr["pred_category_rank"]["actual_category_rank"] == pytest.approx(0.865385, abs=1e-6)
    grid = evaluation.quintile_crosstab(spark, case_c).collect()
    assert len(grid) == 25

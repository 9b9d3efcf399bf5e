"""Test ML models and approximate aggregations against exact results or held-out data."""

import datetime
import math
import random

import numpy as np
import pytest

from filinglens.models import revenue_forecast, similarity
from filinglens.models.fair_multiple import estimate_fair_multiples
from filinglens.models.regression import fit_least_squares
from filinglens.models.restatement_risk import predict_restatement_risk
from filinglens.models.tag_classifier import suggest_lines
from filinglens.plans import learning
from filinglens.plans.facts import approx_tag_usage
from filinglens.plans.statements import approx_line_quantiles
from filinglens.sources.mappings import (
    DEFAULT_MAPPING,
    LineMapping,
    explode_mapping_rules,
)
from filinglens.storage.inputs import Inputs
from tests.build import day, make_fact, frame, assign_fact_ids, write_inputs
from tests.compare import run_sql_definition, collect_sorted, run_sql
from tests.conftest import get_sample_dir


@pytest.fixture(params=["odd", "sample"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_tag_usage_is_within_five_percent(spark, data_dir):
    exact_sql = "SELECT taxonomy, tag, count(*), count(DISTINCT cik), count(DISTINCT accn) FROM facts GROUP BY ALL"
    expected = sorted(
        tuple(row.values()) for row in run_sql(data_dir, exact_sql).to_pylist()
    )
    assert collect_sorted(approx_tag_usage(spark, data_dir)) == [
        (*row[:3], *(pytest.approx(count, rel=0.05) for count in row[3:]))
        for row in expected
    ]


def test_approx_quantile_rank_error_is_within_one_percent(spark, data_dir):
    groups: dict[tuple, list[float]] = {}
    for line in run_sql_definition("statement_lines", data_dir).to_pylist():
        if line["unit"] == "USD":
            groups.setdefault(
                (line["period_type"], line["line_name"], line["period_end"].year), []
            ).append(line["val"])
    for *group_key, n_values, p10, p50, p90 in collect_sorted(
        approx_line_quantiles(spark, data_dir)
    ):
        values = sorted(groups.pop(tuple(group_key)))
        assert n_values == len(values)
        for p, estimate in ((0.1, p10), (0.5, p50), (0.9, p90)):
            ranks = [
                rank for rank, value in enumerate(values, start=1) if value == estimate
            ]
            assert (
                min(abs(rank - p * n_values) for rank in ranks) <= 0.01 * n_values + 1
            )
    assert not groups


@pytest.mark.parametrize(
    "second",
    ["sin(id)", "0.3D", "2 * cos(id) + 1"],
    ids=["independent", "constant", "collinear"],
)
def test_least_squares_matches_numpy(spark, second):
    df = spark.range(50).selectExpr("cos(id) AS a", f"{second} AS b", "sqrt(id) AS y")
    result = np.array(
        collect_sorted(df.withColumn("fitted", fit_least_squares(df, ["a", "b"], "y")))
    )
    design_matrix = np.column_stack([result[:, :2], np.ones(50)])
    assert result[:, 3] == pytest.approx(
        design_matrix @ np.linalg.lstsq(design_matrix, result[:, 2])[0], rel=1e-9
    )


def test_fair_multiples_fit_noiseless_data_and_exclude_implausible_companies(spark):
    plausible = [
        (100, 100, 1.0),
        (100, -100, 0.0),
        (50, 10, -1.0),
        (80, 0, 0.25),
        (80, 0, 0.25),
    ]
    companies = [
        (*row, math.exp(0.5 + 2 * row[1] / row[0] - row[2])) for row in plausible
    ]
    companies += [
        (100, 101, 0, 9),
        (100, 5, 1.01, 9),
        (100, None, 0, 9),
        (100, 5, None, 9),
        (0, 0, 0, 9),
        (9, 1, 0, 0),
    ]
    schema = "cik bigint, ttm_revenue double, ttm_ebitda double, revenue_growth double, ev_revenue double"
    companies_df = frame(
        spark, schema, [(cik, *row) for cik, row in enumerate(companies)]
    )
    ratios_df = companies_df.selectExpr(
        "cik", "revenue_growth", "DATE '2023-12-31' AS period_end"
    )
    result = estimate_fair_multiples(companies_df.drop("revenue_growth"), ratios_df)
    assert collect_sorted(result, "cik", "market_to_fair") == [
        (cik, pytest.approx(1)) for cik in range(len(plausible))
    ]


def test_similarity_and_clustering_use_size_and_margin_features(spark, sample):
    kpis = run_sql_definition("company_kpis", sample).to_pandas().sort_values("cik")
    kpis = kpis.dropna(subset="ttm_ebitda").query("ttm_revenue > 0")
    features = np.column_stack(
        [
            np.log10(kpis.ttm_revenue),
            10 * (kpis.ttm_ebitda / kpis.ttm_revenue).clip(-1, 1),
        ]
    )

    knn_distances = np.sort(np.linalg.norm(features[:, None] - features, axis=2))[
        :, 1:6
    ]
    assert [
        row[3] for row in collect_sorted(learning.similar_companies(spark, sample))
    ] == pytest.approx(knn_distances.ravel())

    clustered = np.array(collect_sorted(learning.company_clusters(spark, sample)))
    assert clustered[:, 1:3] == pytest.approx(features)
    labels = clustered[:, 3].astype(int)
    centroids = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(8)]
    )
    assert (
        np.mean(
            np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1)
            == labels
        )
        >= 0.9
    )
    assert np.sum((features - centroids[labels]) ** 2) <= 0.25 * np.sum(
        (features - features.mean(axis=0)) ** 2
    )


@pytest.mark.parametrize("sizes", [[5.0, 5.0], [5.0, 5.0, 6.0, 9.0]])
def test_each_distinct_point_gets_own_cluster_when_fewer_than_k(spark, sizes):
    features_df = frame(
        spark, "size_score double, margin_score double", [(size, 1.0) for size in sizes]
    )
    assignments = set(
        collect_sorted(
            similarity.cluster_companies(features_df), "size_score", "cluster_id"
        )
    )
    assert (
        len(assignments)
        == len({cluster for _, cluster in assignments})
        == len(set(sizes))
    )


def test_forecast_beats_naive_last_quarter_baseline(spark, sample):
    result = learning.revenue_forecast(spark, sample).toPandas()
    errors = (
        result[["previous_revenue", "predicted_revenue"]]
        .div(result.actual_revenue, axis=0)
        .sub(1)
        .abs()
        .median()
    )
    assert len(result) >= 100
    assert errors.predicted_revenue < 0.9 * errors.previous_revenue


def test_forecasts_of_irregular_series_are_finite_and_ignore_holdout_value(spark):
    def run_forecast(holdout_value: float):
        rng, quarters = random.Random(4), []
        series_specs = [
            (5, 91, 0.1),
            (6, 91, 0),
            (20, 91, 0.1),
            (9, 3, 1),
            (7, 3000, 200),
        ]
        for cik, (length, gap_days, sigma) in enumerate(series_specs):
            values = [math.exp(rng.gauss(0, sigma)) for _ in range(length - 1)] + [
                holdout_value,
                -1.0,
            ]
            period_ends = [
                day("1950-01-01") + datetime.timedelta(gap_days * step)
                for step in range(length + 1)
            ]
            quarters += [
                (cik, "revenue", end, value) for end, value in zip(period_ends, values)
            ]
        quarters_df = frame(
            spark, "cik bigint, line_name string, period_end date, val double", quarters
        )
        return dict(
            collect_sorted(
                revenue_forecast.forecast_revenue(quarters_df),
                "cik",
                "predicted_revenue",
            )
        )

    predicted = run_forecast(1.0)
    assert list(predicted) == [1, 2, 3, 4]
    assert all(0 < value < math.inf for value in predicted.values())
    assert run_forecast(1e9) == pytest.approx(predicted, rel=1e-12)


def test_forecast_extrapolates_growth_across_multi_year_gap(spark):
    steps = [*range(12), 32]
    period_ends = [
        day("2000-03-31") + datetime.timedelta(round(91.3125 * step)) for step in steps
    ]
    quarters = [
        (cik, "revenue", end, math.exp(0.005 * cik * step))
        for cik in range(1, 5)
        for end, step in zip(period_ends, steps)
    ]
    quarters_df = frame(
        spark, "cik bigint, line_name string, period_end date, val double", quarters
    )
    for row in revenue_forecast.forecast_revenue(quarters_df).collect():
        assert abs(row.predicted_revenue - row.actual_revenue) < abs(
            row.previous_revenue - row.actual_revenue
        )


def test_restated_filings_get_higher_risk_scores(spark, sample):
    result = learning.restatement_risk(spark, sample).toPandas()
    prior_fact_ids = {
        row["prior_fact_id"]
        for row in run_sql_definition("restatement_log", sample).to_pylist()
        if row["days_between"] > 0
    }
    facts = run_sql(sample, "SELECT fact_id, cik, accn FROM facts").to_pylist()
    restated_filings = {
        (row["cik"], row["accn"]) for row in facts if row["fact_id"] in prior_fact_ids
    }
    expected = {
        (
            row["cik"],
            row["accn"],
            row["filed"],
            (row["cik"], row["accn"]) in restated_filings,
        )
        for row in run_sql_definition("filing_summary", sample).to_pylist()
        if row["form"] in ("10-K", "20-F", "40-F", "10-Q")
        and row["filed"]
        and row["filed"].year == 2023
    }
    assert sorted(
        result.drop(columns="risk").itertuples(index=False, name=None)
    ) == sorted(expected)
    assert result.risk.between(0, 1).all()
    is_concordant = (
        result.risk[result.was_restated].to_numpy()[:, None]
        > result.risk[~result.was_restated].to_numpy()
    )
    assert is_concordant.mean() > 0.7


def test_risk_score_has_no_leakage_from_later_filings(spark):
    past_facts = [
        make_fact("2021-03-31", 1, filed="2021-05-01", accn="first"),
        make_fact("2021-03-31", 2, filed="2022-05-01", accn="second"),
        make_fact("2023-03-31", 3, filed="2023-05-01", accn="scored"),
    ]
    later_facts = [
        make_fact("2023-03-31", 4, filed="2024-05-01", accn="restating"),
        make_fact("2023-04-30", 5, filed="2023-05-02", accn="scored", form="10-K"),
        make_fact("2020-01-31", 6, filed=None, accn="scored"),
    ]
    [before] = predict_restatement_risk(
        frame(spark, "facts", assign_fact_ids(past_facts)), 2023
    ).collect()
    [after] = predict_restatement_risk(
        frame(spark, "facts", assign_fact_ids(past_facts + later_facts)), 2023
    ).collect()
    assert (before.was_restated, after.was_restated) == (False, True)
    assert after.risk == pytest.approx(before.risk)


def test_null_and_non_finite_values_neither_trigger_nor_mask_restatements(spark):
    history = [
        make_fact("2023-03-31", 1, filed="2023-05-01", accn="first"),
        make_fact("2023-03-31", float("nan"), filed="2023-06-01", accn="not a number"),
        make_fact("2023-03-31", None, filed="2023-07-01", accn="null"),
        make_fact("2023-03-31", 2, filed="2023-08-01", accn="second"),
        make_fact("2023-03-31", 3, filed="2023-08-01", accn="the same day"),
        make_fact("2023-03-31", float("inf"), filed="2023-09-01", accn="too large"),
    ]
    scored = predict_restatement_risk(
        frame(spark, "facts", assign_fact_ids(history)), 2023
    ).collect()
    assert len(scored) == len(history)
    assert [row.accn for row in scored if row.was_restated] == ["first"]


def test_classifier_labels_held_out_tags_and_skips_unrelated_tags(spark, sample):
    inputs = Inputs(spark, sample)
    training_mapping = LineMapping(
        {line: tags[:1] for line, tags in DEFAULT_MAPPING.tags_by_line.items()}
    )
    holdout_labels = {
        tag: line
        for line, tags in DEFAULT_MAPPING.tags_by_line.items()
        for _, tag in tags[1:]
    } | {
        "RevenueFromCustomerContractsNet": "revenue",
        "DepreciationAndAccretionCombined": "da",
        "CashIncludingRestrictedBalances": "cash",
    }
    result = suggest_lines(
        inputs.facts,
        explode_mapping_rules(inputs.mapping_files).limit(0),
        training_mapping,
    )
    predictions = {
        row.tag: row for row in result.filter("taxonomy = 'us-gaap'").collect()
    }
    assert (
        np.mean(
            [
                predictions[tag].closest_line == line
                for tag, line in holdout_labels.items()
            ]
        )
        >= 0.85
    )
    assert (
        np.mean(
            [
                predictions[tag].suggested_line == line
                for tag, line in holdout_labels.items()
            ]
        )
        >= 0.65
    )
    assert (
        np.mean(
            [
                row.suggested_line is None
                for tag, row in predictions.items()
                if tag not in holdout_labels
            ]
        )
        >= 0.95
    )


def test_classifier_holdout_accuracy_meets_threshold(spark, sample):
    holdout = learning.tag_classifier_holdout(spark, sample).toPandas()
    assert len(holdout) >= 25
    assert holdout.is_right.mean() >= 0.8


def test_classifier_agrees_with_unseen_analyst_reviews(spark):
    data_dir = get_sample_dir("sf0.1")
    consensus_df = learning.tag_review_consensus(spark, data_dir).filter(
        "consensus IS NOT NULL AND n_votes >= 2"
    )
    reviewed_tags = (
        learning.tag_line_classifier(spark, data_dir)
        .join(consensus_df, ["taxonomy", "tag"])
        .toPandas()
    )
    tags_with_line = reviewed_tags.query("consensus != 'none'")
    assert (tags_with_line.suggested_line == tags_with_line.consensus).mean() >= 0.7
    assert (
        reviewed_tags.query("consensus == 'none'").suggested_line.isna().mean() >= 0.97
    )
    suggestions = dict(zip(reviewed_tags.tag, reviewed_tags.suggested_line))
    assert (suggestions["RevenueFromGoodsDelivered"], suggestions["TaxCharge"]) == (
        "revenue",
        "income_tax",
    )


def test_classifier_scores_only_unmapped_tags(spark, odd):
    result = learning.tag_line_classifier(spark, odd).toPandas()
    assert list(result.query("taxonomy == 'us-gaap'").tag) == ["revenues"]
    assert result.probability.between(0, 1).all()


@pytest.mark.parametrize(
    "query",
    [
        learning.similar_companies,
        learning.company_clusters,
        learning.fair_multiple_model,
        learning.revenue_forecast,
        learning.restatement_risk,
    ],
)
def test_empty_training_data_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_inputs(tmp_path)).isEmpty()

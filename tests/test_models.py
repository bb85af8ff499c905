"""Test the models on holdout contracts, synthetic patterns and messy data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date
from statistics import median

import numpy as np
import pyarrow.parquet as pq
import pytest

from quartermill.definitions import inline_dependencies
from quartermill.plans.models.forecast import contracting_forecast
from quartermill.plans.models.outcomes import amount_imputation, filing_propensity
from quartermill.plans.models.outliers import unusual_projects
from quartermill.plans.models.titles import technology_classifier, title_topics
from quartermill.plans.models.units import unit_recommendations, unit_segments
from tests.support import bag, sql_rows, write_inputs


@pytest.fixture(params=["medium_dir", "messy_dir"])
def data_dir(request):
    if request.param == "messy_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture
def learnable(data_dir, medium_dir):
    """Return whether to check model quality. Messy data is random, so it only supports structural checks."""
    return data_dir == medium_dir


def query_rows(data_dir, query):
    return sql_rows(data_dir, inline_dependencies(f"-- uses: projects, links\n{query}"))


def write_portfolio_inputs(output_dir, rows):
    return write_inputs(
        output_dir,
        portfolio=[
            {"codigo_projeto": str(code), **row} for code, row in enumerate(rows)
        ],
    )


def test_technology_classifier(spark, data_dir, learnable):
    train_filter = "(contracted < '2024-01-01' AND tecnologia_habilitadora NOT NULL)"
    labels = {
        label
        for (label,) in query_rows(
            data_dir,
            f"SELECT tecnologia_habilitadora FROM projects WHERE {train_filter}",
        )
    }
    expected_rows = query_rows(
        data_dir,
        f"SELECT codigo_projeto, tecnologia_habilitadora FROM projects WHERE {train_filter} IS NOT TRUE",
    )
    result = technology_classifier(spark, data_dir).collect()
    assert Counter(row[:2] for row in result) == Counter(expected_rows)
    assert all(
        row.predicted_label in labels and 0 <= row.confidence <= 1 for row in result
    )
    if learnable:
        assert (
            np.mean(
                [
                    row.predicted_label == row.given_label
                    for row in result
                    if row.given_label
                ]
            )
            >= 0.65
        )


def test_filing_propensity(spark, data_dir, learnable):
    outcomes_sql = """
        SELECT codigo_projeto, if(contracted > '2022-09-30', NULL, EXISTS (
            FROM pedidos_pi f WHERE f.codigo_projeto = p.codigo_projeto AND data_pedido - contracted BETWEEN 0 AND 730
        ))
        FROM projects p WHERE contracted BETWEEN '2021-01-01' AND '2024-09-30'
    """
    result = filing_propensity(spark, data_dir).collect()
    assert Counter(row[:2] for row in result) == Counter(
        query_rows(data_dir, outcomes_sql)
    )
    assert all(0 <= row.probability <= 1 for row in result)
    if learnable:
        positive_scores, negative_scores = (
            np.array([row.probability for row in result if row.filed is outcome])
            for outcome in (True, False)
        )
        assert np.greater.outer(positive_scores, negative_scores).mean() >= 0.62


def test_amount_imputation(spark, data_dir, learnable):
    expected_sql = "SELECT codigo_projeto, valor_empresa v FROM projects WHERE v IS NULL OR contracted >= '2024-01-01'"
    result = amount_imputation(spark, data_dir).collect()
    assert Counter(row[:2] for row in result) == Counter(
        query_rows(data_dir, expected_sql)
    )
    assert all(0 <= row.estimate < math.inf for row in result)
    if learnable:
        [(baseline_estimate,)] = query_rows(
            data_dir,
            "SELECT median(valor_empresa) FROM projects WHERE year(contracted) < 2024 AND valor_empresa > 0",
        )
        labelled_rows = [row for row in result if (row.valor_empresa or 0) > 0]
        median_abs_error = median(
            abs(row.estimate - float(row.valor_empresa)) for row in labelled_rows
        )
        assert (
            median_abs_error
            <= median(
                abs(baseline_estimate - row.valor_empresa) for row in labelled_rows
            )
            / 2
        )


@pytest.mark.parametrize(
    "job", [technology_classifier, filing_propensity, amount_imputation]
)
def test_empty_training_set_yields_null_predictions(spark, tmp_path, job):
    data_dir = write_portfolio_inputs(
        tmp_path,
        [
            {
                "data_contrato": "1/2/2024",
                "tecnologia_habilitadora": "T",
                "valor_empresa": 5,
            }
        ],
    )
    assert [row[-1] for row in job(spark, data_dir).collect()] == [None]


@pytest.mark.parametrize(
    "job, expected",
    [(technology_classifier, 1), (filing_propensity, 0), (amount_imputation, 5)],
)
def test_single_training_row_yields_predictions(spark, tmp_path, job, expected):
    rows = [
        {
            "data_contrato": "1/2/2020",
            "tecnologia_habilitadora": "",
            "valor_empresa": 5,
        },
        {"data_contrato": "1/2/2024"},
    ]
    assert [
        row[-1] for row in job(spark, write_portfolio_inputs(tmp_path, rows)).collect()
    ] == [expected]


def test_unit_segments(spark, data_dir, learnable):
    technology_counts = defaultdict(Counter)
    for unit, technology in query_rows(
        data_dir,
        "SELECT unidade u, tecnologia_habilitadora t FROM projects WHERE u || t NOT NULL",
    ):
        technology_counts[unit][technology] += 1
    technologies = sorted(set().union(*technology_counts.values()))
    profiles = {
        unit: np.array([counts[t] for t in technologies]) / counts.total()
        for unit, counts in technology_counts.items()
        if counts.total() >= 5
    }
    result = unit_segments(spark, data_dir).collect()
    assert Counter(row[:2] for row in result) == Counter(
        (unit, technology_counts[unit].total()) for unit in profiles
    )
    for row in result:
        centroid = np.mean(
            [
                profiles[peer.unidade]
                for peer in result
                if peer.segment_no == row.segment_no
            ],
            axis=0,
        )
        assert 1 <= row.segment_no <= 8
        assert row.centre_distance == pytest.approx(
            np.linalg.norm(profiles[row.unidade] - centroid)
        )
    if learnable:
        assert (
            np.mean([row.centre_distance**2 for row in result])
            <= 0.6 * np.var(list(profiles.values()), axis=0).sum()
        )


def test_identical_profiles_share_a_segment(spark, tmp_path):
    rows = [{"unidade": unit, "tecnologia_habilitadora": "T"} for unit in "ab" * 5]
    data_dir = write_portfolio_inputs(
        tmp_path, [*rows, {"unidade": "too small", "tecnologia_habilitadora": "U"}]
    )
    assert bag(unit_segments(spark, data_dir), "segment_no", "centre_distance") == {
        (1, 0.0): 2
    }


def test_unit_segments_handles_high_cardinality_technologies(spark, tmp_path):
    rows = [
        {"unidade": unit, "tecnologia_habilitadora": f"{unit < 'c'}{n}"}
        for unit in "abcd"
        for n in range(6_000)
    ]
    result = sorted(
        unit_segments(spark, write_portfolio_inputs(tmp_path, rows)).collect()
    )
    assert (
        result[0].segment_no
        == result[1].segment_no
        != result[2].segment_no
        == result[3].segment_no
    )
    assert {row.centre_distance for row in result} == {0}


OUTCOME_CHANGES = [
    (technology_classifier, {"tecnologia_habilitadora": "other"}),
    (filing_propensity, {"data_pedido": date(2024, 12, 31)}),
    (amount_imputation, {"valor_empresa": 1}),
    (unit_recommendations, {"cnpj": "other"}),
]


@pytest.mark.parametrize("job, changes", OUTCOME_CHANGES)
def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, small_dir, tmp_path, job, changes
):
    def read_rows(table):
        return pq.read_table(f"{small_dir}/{table}.parquet").to_pylist()

    holdout_codes = {
        code
        for (code,) in query_rows(
            small_dir,
            "SELECT codigo_projeto FROM projects WHERE year(contracted) >= 2024",
        )
    }
    modified_tables = {
        table: [
            row | changes if row["codigo_projeto"] in holdout_codes else row
            for row in read_rows(table)
        ]
        for table in ("portfolio", "projetos_empresas", "pedidos_pi")
    }
    before, after = (
        sorted(
            job(spark, data_dir).drop("given_label", "filed", "valor_empresa").collect()
        )
        for data_dir in (small_dir, write_inputs(tmp_path, **modified_tables))
    )
    assert (
        holdout_codes
        and before
        and [tuple(row) for row in after]
        == [pytest.approx(tuple(row)) for row in before]
    )


def test_unit_recommendations(spark, data_dir, learnable):
    train_units = defaultdict(set)
    holdout_units = defaultdict(set)
    interactions_sql = """
        SELECT cnpj, unidade, year(contracted) FROM projects NATURAL JOIN links
        WHERE unidade NOT NULL AND contracted NOT NULL
    """
    for cnpj, unit, year in query_rows(data_dir, interactions_sql):
        (train_units if year < 2024 else holdout_units)[cnpj].add(unit)
    popularity = Counter(unit for units in train_units.values() for unit in units)
    units_by_popularity = sorted(popularity, key=lambda unit: (-popularity[unit], unit))
    recommendations = defaultdict(dict)
    for cnpj, rank, unit in unit_recommendations(spark, data_dir).collect():
        recommendations[cnpj][unit] = rank
    assert recommendations.keys() <= train_units.keys()
    hits = baseline_hits = 0
    for cnpj, units in train_units.items():
        candidates = [unit for unit in units_by_popularity if unit not in units]
        assert recommendations[cnpj].keys() <= set(candidates)
        assert sorted(recommendations[cnpj].values()) == list(
            range(1, len(candidates[:5]) + 1)
        )
        hits += bool(holdout_units[cnpj] & recommendations[cnpj].keys())
        baseline_hits += bool(holdout_units[cnpj] & set(candidates[:5]))
    if learnable:
        assert hits >= 1.5 * baseline_hits > 0


def test_forecast_accuracy_on_holdout_quarters(spark, medium_dir):
    result = contracting_forecast(spark, medium_dir).collect()
    [(contract_count,)] = query_rows(
        medium_dir,
        "SELECT count(tecnologia_habilitadora) FROM projects WHERE contracted BETWEEN '2023-10-01' AND '2024-09-30'",
    )
    assert sum(row.actual_count for row in result) == contract_count
    max_relative_error = 0.15 if contract_count >= 10_000 else 0.3
    assert (
        sum(abs(row.forecast_count - row.actual_count) for row in result)
        <= max_relative_error * contract_count
    )


def test_forecast_extrapolates_trend_and_clips_at_zero(spark, tmp_path):
    contract_months = {
        "rising": [1, 4, 4, 7, 7, 7, 10],
        "falling": [1, 1, 4],
        "new": [9],
        "too new": [10],
        None: [1],
    }
    rows = [
        {"tecnologia_habilitadora": technology, "data_contrato": f"1/{month}/2023"}
        for technology in contract_months
        for month in contract_months[technology]
    ]
    result = sorted(
        contracting_forecast(
            spark, write_portfolio_inputs(tmp_path, rows), quarters=2
        ).collect()
    )
    assert [row.dt_ref for row in result] == ["202312", "202403"] * 3
    assert [row.actual_count for row in result] == [0, 0, 0, 0, 1, 0]
    assert [row.forecast_count for row in result] == pytest.approx([0, 0, 1, 1, 4, 5])


def test_title_topics_recovers_synthetic_topics(spark, tmp_path):
    optics = "Laser de fibra ÓPTICA com lente, prisma e espelho"
    biology = "Enzima para célula em cultura, soro, gene e levedura"
    titles = (
        [(optics, 2020)] * 30
        + [(biology, 2020)] * 10
        + [(biology, 2021)] * 20
        + [(None, 2021), ("de", 2021)]
    )
    data_dir = write_portfolio_inputs(
        tmp_path,
        [
            {"titulo_publico": title, "data_contrato": f"1/1/{year}"}
            for title, year in titles
        ],
    )
    result = title_topics(spark, data_dir, topics=2).collect()
    counts = {
        ("optica" in row.top_terms, row.contract_year): row.project_count
        for row in result
    }
    assert counts == {(True, 2020): 30, (False, 2020): 10, (False, 2021): 20}


def test_title_topics_keeps_rare_terms_in_large_vocabulary(spark, tmp_path):
    long_title = " ".join(f"w{i}" for i in range(21_000))
    data_dir = write_portfolio_inputs(
        tmp_path,
        [
            {"titulo_publico": title}
            for title in [long_title] * 9 + ["grafeno raro"] * 3
        ],
    )
    assert ("grafeno, raro", 3) in bag(
        title_topics(spark, data_dir, topics=2), "top_terms", "project_count"
    )


def test_topic_shares_sum_to_one_per_year(spark, messy_dir):
    shares = (
        title_topics(spark, messy_dir)
        .groupBy("contract_year")
        .sum("topic_share")
        .collect()
    )
    assert shares and all(share == pytest.approx(1) for _, share in shares)


def test_outliers_are_detected_within_peer_groups(spark, tmp_path):
    def make_project(unit, funding):
        return {
            "unidade": unit,
            "tecnologia_habilitadora": "T",
            "valor_fomento": funding,
        }

    inliers = [
        make_project(unit, scale * (100 + offset))
        for unit, scale in (("small", 1), ("large", 1_000))
        for offset in range(40)
    ]
    data_dir = write_portfolio_inputs(
        tmp_path,
        [
            make_project("small", 120_000),
            make_project(None, -(10**12)),
            make_project("small", None),
            *inliers,
        ],
    )
    outliers_df = unusual_projects(spark, data_dir).selectExpr(
        "codigo_projeto", "measure", "peer_group", "score > 0"
    )
    assert bag(outliers_df) == Counter(
        [
            ("0", "funding", "unit_and_technology", True),
            ("1", "funding", "technology", False),
        ]
    )

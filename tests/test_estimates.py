"""Compare the approximate indicators with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from quartermill.definitions import inline_dependencies
from quartermill.plans.indicators.estimates import (
    QUANTILES,
    approx_company_reach,
    approx_value_quantiles,
    company_sketches,
    frequent_companies,
    estimate_reach_from_sketches,
)
from tests.support import bag, sql_rows


@pytest.fixture(params=["medium_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_grouped_values(data_dir, query):
    """Run the query and return the sorted values of its last column, grouped by the other columns."""
    groups = defaultdict(list)
    for *key, value in sql_rows(
        data_dir, inline_dependencies(f"-- uses: contracted_projects, links\n{query}")
    ):
        groups[tuple(key)].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def test_company_reach_is_within_tolerance_and_reproducible_from_stored_sketches(
    spark, data_dir, tmp_path
):
    exact = query_grouped_values(
        data_dir,
        "SELECT tecnologia_habilitadora, contract_quarter, cnpj FROM contracted_projects NATURAL JOIN links",
    )
    reach = bag(approx_company_reach(spark, data_dir, str(tmp_path)))
    assert {row[:2] for row in reach} == exact.keys()
    for technology, quarter, quarterly_count, cumulative_count in reach:
        cnpjs_to_date = {
            cnpj
            for key, cnpjs in exact.items()
            if key[0] == technology and key[1] <= quarter
            for cnpj in cnpjs
        }
        assert (quarterly_count, cumulative_count) == pytest.approx(
            (len(set(exact[technology, quarter])), len(cnpjs_to_date)), rel=0.05, abs=2
        )
    assert (
        bag(
            estimate_reach_from_sketches(
                spark.read.parquet(str(tmp_path / "company_sketches"))
            )
        )
        == reach
    )


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    links_df = spark.range(500_000).selectExpr(
        "'p' AS codigo_projeto", "string(id) AS cnpj"
    )
    project_df = spark.sql(
        "SELECT 'p' AS codigo_projeto, 't' AS tecnologia_habilitadora, DATE '2024-01-01' AS data_contrato"
    )
    sketches_df = company_sketches(project_df, links_df)
    assert len(sketches_df.first().sketch) < 40_000
    assert estimate_reach_from_sketches(
        sketches_df
    ).first().companies_acum == pytest.approx(500_000, rel=0.02)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = query_grouped_values(
        data_dir,
        "SELECT area_aplicacao, contract_year, valor_total FROM contracted_projects WHERE valor_total NOT NULL",
    )
    result = approx_value_quantiles(spark, data_dir).collect()
    assert len(result) == len(exact)
    for row in result:
        totals = exact[row[:2]]
        assert (row.project_count, row.min_total, row.max_total) == (
            len(totals),
            totals[0],
            totals[-1],
        )
        assert row.p25 <= row.p50 <= row.p75 <= row.p99
        for name, quantile in QUANTILES.items():
            ranks = range(
                bisect_left(totals, row[name]) + 1, bisect_right(totals, row[name]) + 1
            )
            assert any(
                abs(rank - quantile * len(totals)) <= 0.005 * len(totals) + 1
                for rank in ranks
            )


def test_frequent_companies_are_exactly_those_meeting_frequency_threshold(
    spark, data_dir
):
    counts = dict(
        sql_rows(
            data_dir,
            "SELECT cnpj, count(*) FROM projetos_empresas WHERE cnpj NOT NULL GROUP BY ALL",
        )
    )
    total_links = sum(counts.values())
    expected = {
        (cnpj, count, total_links): 1
        for cnpj, count in counts.items()
        if count * 1_000 >= total_links
    }
    assert bag(frequent_companies(spark, data_dir)) == expected

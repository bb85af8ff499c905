"""Tests for skewed joins where one join key, possibly null, accounts for a third of the rows on either side."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from quartermill.period import CURRENT_PERIOD
from quartermill.plans.reports.basis import ReportBasis
from quartermill.plans.reports.quarterly import COMPANY_REPORT
from quartermill.plans.reports.wide_links import project_links
from quartermill.plans.views.matches import (
    links_with_projects,
    projects_with_filing_counts,
)
from quartermill.sources.tables import read_inputs
from quartermill.streaming.unit_figures import stage_eligible_projects, link_facts
from tests.support import assert_matches_sql, write_inputs
from tests.test_definitions import get_job_sql

ROWS, TASKS = 3_000, 24


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with auto-broadcast joins and adaptive query execution disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", str(TASKS))
    return session


def write_skewed_inputs(folder, skewed_table, hot_key):
    rows = [
        {
            "codigo_projeto": f"p{n}",
            "cnpj": f"c{n}",
            "unidade": f"u{n}",
            "data_contrato": "1/8/2024",
        }
        for n in range(ROWS)
    ]
    tables = dict.fromkeys(
        ("portfolio", "projetos_empresas", "informacoes_empresas", "info_unidades"),
        rows,
    )
    tables[skewed_table] = [
        row | {"codigo_projeto": hot_key} if n % 3 == 0 else row
        for n, row in enumerate(rows)
    ]
    return write_inputs(
        folder,
        **tables,
        pedidos_pi=[row | {"data_pedido": date(2024, 9, 1)} for row in rows],
    )


def assert_evenly_spread(df):
    rows_per_partition = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert max(rows_per_partition.values()) <= 3 * rows_per_partition.total() / TASKS


@pytest.mark.parametrize(
    "job", [links_with_projects, projects_with_filing_counts, project_links]
)
@pytest.mark.parametrize("table", ["portfolio", "projetos_empresas"])
@pytest.mark.parametrize("code", ["p0", None])
def test_hot_key_does_not_skew_partitions(cluster, tmp_path, job, table, code):
    data_dir = write_skewed_inputs(tmp_path, table, code)
    result_df = job(cluster, data_dir)
    assert_evenly_spread(result_df)
    assert_matches_sql(result_df, data_dir, get_job_sql(job.__name__))


@pytest.mark.parametrize("table", ["portfolio", "projetos_empresas"])
def test_company_report_distributes_hot_project_across_partitions(
    cluster, tmp_path, table
):
    data_dir = write_skewed_inputs(tmp_path, table, "p0")
    report_df = COMPANY_REPORT.build(
        ReportBasis(read_inputs(cluster, data_dir), CURRENT_PERIOD)
    )
    assert_evenly_spread(report_df)
    assert_matches_sql(report_df, data_dir, get_job_sql("company_report"))


@pytest.mark.parametrize(("code", "shuffled_whole"), [("p0", False), (None, True)])
def test_contracts_aggregate_before_shuffle_only_for_non_null_hot_key(
    cluster, tmp_path, capsys, code, shuffled_whole
):
    ReportBasis(
        read_inputs(cluster, write_skewed_inputs(tmp_path, "portfolio", code)),
        CURRENT_PERIOD,
    ).contracted.explain()
    _, shuffle, child_plan = capsys.readouterr().out.partition("REPARTITION_BY_COL")
    assert (
        bool(shuffle) == ("IsNotNull(codigo_projeto)" in child_plan) == shuffled_whole
    )


def test_hot_project_links_are_salted_and_aggregated_before_state_update(
    cluster, tmp_path, capsys
):
    inputs = read_inputs(
        cluster, write_skewed_inputs(tmp_path, "projetos_empresas", "p0")
    )
    facts_df = link_facts(
        inputs.projetos_empresas,
        stage_eligible_projects(inputs.portfolio, CURRENT_PERIOD),
    )
    facts_df.explain()
    assert (
        "_salt" in capsys.readouterr().out
        and facts_df.filter("subject = 'p0'").count() == 1
    )
    assert_evenly_spread(facts_df)

"""Verify that wide rows are not shuffled when the join keys are too large to broadcast."""

from __future__ import annotations

from collections import Counter

import pytest

from quartermill.operators import key_filter
from quartermill.operators.merging import upsert
from quartermill.operators.skew import estimated_bytes
from quartermill.period import CURRENT_PERIOD
from quartermill.plans.delivery.close import close_period
from quartermill.plans.quality.cleansing import deduplicate_sheet
from quartermill.plans.reports.basis import ReportBasis
from quartermill.plans.reports.quarterly import REPORTS, build_shared_basis
from quartermill.plans.revisions.arrivals import read_arrivals, revised_portfolio
from quartermill.plans.revisions.mentions import (
    to_index_keys,
    corrected_keys,
    projects_mentioning,
)
from quartermill.plans.revisions.refresh import MaterializedReport
from quartermill.session import setting
from quartermill.sinks.key_buckets import KeyLookup, adjust_sums, key_bucket_layout
from quartermill.sinks.table_sets import TableSetVersion, TableSet
from quartermill.sources.tables import read_inputs
from quartermill.storage import stage
from tests.messy import messy_tables
from tests.support import assert_matches_sql, bag, count_shuffled_rows, write_inputs
from tests.test_definitions import get_job_sql

ROWS, FEW = 300, 30


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write synthetic projects with one company each, plus a single project revision."""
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
    revisions = [rows[0] | {"revisao_id": 1, "titulo_publico": "revised"}]
    return write_inputs(
        tmp_path_factory.mktemp("plain"), **tables, portfolio_revisoes=revisions
    )


@pytest.fixture
def written(spark, as_if_large, monkeypatch):
    """Capture every DataFrame written during the test."""
    dfs, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: dfs.append(df) or get_writer(df))
    )
    return dfs


def test_period_close_shuffles_each_title_once(
    spark, data_dir, written, tmp_path, monkeypatch
):
    # Broadcast only the units table. When it is too large to broadcast, the lookup costs one extra shuffle.
    monkeypatch.setattr(
        "quartermill.plans.reports.basis.broadcast_if_small",
        lambda units, _: units.hint("broadcast"),
    )
    close_period(spark, data_dir, str(tmp_path), CURRENT_PERIOD)
    renamed_dfs = [
        df.withColumnRenamed("emp_14_titulo_projeto", "titulo_publico")
        for df in written
    ]
    renamed_dfs = [
        df.withColumnRenamed("proj_09_titulo_projeto", "titulo_publico")
        for df in renamed_dfs
    ]
    assert count_shuffled_rows("titulo_publico", *renamed_dfs) == ROWS


@pytest.mark.parametrize("key_type", ["long", "int"])
def test_key_filter_split_is_exact_despite_bitmap_collisions(
    spark, as_if_large, monkeypatch, key_type
):
    monkeypatch.setattr(key_filter, "BITMAP_WORDS", 1)
    df = spark.range(400).selectExpr("nullif(id DIV 2, 0) AS code")
    keys_df = spark.range(0, 200, 5).selectExpr(
        f"CAST(nullif(id, 0) AS {key_type}) AS key"
    )
    matched_df, unmatched_df = key_filter.KeyFilter(keys_df).split(df, ["code"])
    assert bag(matched_df) == Counter({(code or None,): 2 for code in range(0, 200, 5)})
    assert bag(unmatched_df) == Counter({(code,): 2 for code in range(200) if code % 5})


def test_late_link_does_not_shuffle_unaffected_entries_or_report_rows(
    spark, data_dir, written, tmp_path
):
    arrivals = read_arrivals(spark, data_dir)
    materialized = MaterializedReport(spark, str(tmp_path))
    links_df = arrivals["projetos_empresas"]
    initial_arrivals = arrivals | {"projetos_empresas": links_df.filter("cnpj != 'c7'")}
    materialized.start(
        read_inputs(spark, data_dir),
        initial_arrivals,
        CURRENT_PERIOD,
        buckets=1,
        companies=True,
    )
    written.clear()
    materialized.refresh(1, {"projetos_empresas": links_df.filter("cnpj = 'c7'")})
    assert bag(materialized.partner_changes(), "cnpj", "rows_gained") == Counter(
        [("c7", 1)]
    )
    assert materialized.report().count() == ROWS
    assert count_shuffled_rows("empresa", *written) < FEW
    assert count_shuffled_rows("proj_09_titulo_projeto", *written) < FEW


def test_upsert_shuffles_only_affected_rows(spark, as_if_large):
    target_df = spark.range(ROWS).selectExpr(
        "nullif(id, 0) AS code", "'old' AS title", "0 AS version"
    )
    batch_df = spark.range(-1, 3).selectExpr(
        "nullif(id, 0) AS code", "'new' AS title", "1 AS version"
    )
    merged_df = upsert(stage(target_df), batch_df, "code", ["version"])
    assert count_shuffled_rows("title", merged_df) < FEW
    assert bag(merged_df, "title") == Counter({("old",): ROWS - 2, ("new",): 3})


def test_revised_portfolio_does_not_shuffle_unrevised_projects(
    spark, data_dir, as_if_large
):
    arrivals = read_arrivals(spark, data_dir)
    revised_df = revised_portfolio(
        arrivals["portfolio"], arrivals["portfolio_revisoes"]
    )
    assert count_shuffled_rows("titulo_publico", revised_df) < FEW
    assert bag(revised_df, "titulo_publico") == Counter(
        {(None,): ROWS - 1, ("revised",): 1}
    )


@pytest.mark.parametrize("repeats", [2, 7], ids=["even", "hot project"])
def test_reports_from_shared_basis_match_sql_definitions(
    spark, as_if_large, tmp_path, repeats
):
    rows = [
        {
            "codigo_projeto": f"p{n}",
            "cnpj": f"c{n}",
            "unidade": "u",
            "data_contrato": "1/8/2024",
            "empresa": f"e{n}",
        }
        for n in range(ROWS)
    ]
    with_dupes = rows + [rows[0] | {"empresa": f"again {n}"} for n in range(1, repeats)]
    orphans = [
        rows[1] | {"cnpj": None},
        rows[2] | {"cnpj": "unknown"},
        rows[3] | {"codigo_projeto": None},
    ]
    tables = {
        "portfolio": with_dupes,
        "projetos_empresas": rows + orphans,
        "informacoes_empresas": with_dupes + orphans[:1] * 2,
    }
    input_dir = write_inputs(tmp_path, **tables)
    basis = build_shared_basis(read_inputs(spark, input_dir), CURRENT_PERIOD)
    assert bool(basis.partner_blocks.links.hot_projects) == (repeats > 2)
    for report in REPORTS:
        assert_matches_sql(report.build(basis), input_dir, get_job_sql(report.name))


def test_deduplication_does_not_shuffle_rows_with_unique_keys(
    spark, as_if_large, tmp_path
):
    rows = [
        {"codigo_projeto": f"p{n % ROWS}", "titulo_publico": f"t{n}"}
        for n in range(ROWS + 2)
    ]
    deduped_df = deduplicate_sheet(
        "portfolio",
        read_inputs(spark, write_inputs(tmp_path, portfolio=rows)).portfolio,
    ).remaining
    assert count_shuffled_rows("titulo_publico", deduped_df) < FEW
    assert bag(deduped_df, "titulo_publico") == Counter((f"t{n}",) for n in range(ROWS))


def test_initial_report_is_written_without_extra_shuffle(
    spark, data_dir, written, tmp_path
):
    materialized = MaterializedReport(spark, str(tmp_path))
    materialized.start(
        read_inputs(spark, data_dir), read_arrivals(spark, data_dir), CURRENT_PERIOD
    )
    assert count_shuffled_rows("proj_09_titulo_projeto", *written) == 0
    assert materialized.report().count() == ROWS


def test_table_set_without_shuffle_hash_buckets_by_xxhash64(spark, tmp_path):
    bucket_expr = key_bucket_layout(
        TableSetVersion(spark, str(tmp_path), facts={"buckets": 7}), "id"
    ).part
    assert (
        spark.range(ROWS)
        .withColumn("part", bucket_expr)
        .filter("part != pmod(xxhash64(id), 7)")
        .isEmpty()
    )


def test_key_lookup_shuffles_only_matching_rows(spark, data_dir, as_if_large, tmp_path):
    portfolio_df = read_inputs(spark, data_dir).portfolio
    with TableSet(spark, str(tmp_path)).change() as draft:
        draft.facts["buckets"] = 1
        draft.replace(
            "portfolio", portfolio_df, key_bucket_layout(draft, "codigo_projeto")
        )
    matched_df = KeyLookup(
        draft, portfolio_df.filter("unidade = 'u7'").select("codigo_projeto")
    ).rows("portfolio")
    assert count_shuffled_rows("titulo_publico", matched_df) < FEW
    assert bag(matched_df, "codigo_projeto") == Counter([("p7",)])


def test_mention_index_shuffles_each_kind_once_on_demand(
    spark, data_dir, written, tmp_path
):
    arrivals = read_arrivals(spark, data_dir)
    unit_keys_df = to_index_keys(
        arrivals["portfolio"].filter("unidade = 'u7'"), "unidade"
    )
    company_keys_df = to_index_keys(
        arrivals["projetos_empresas"].filter("cnpj = 'c8'"), "cnpj"
    )
    with TableSet(spark, str(tmp_path)).change() as draft:
        draft.facts["buckets"] = 2
        for name, df in arrivals.items():
            draft.replace(name, df, key_bucket_layout(draft, "codigo_projeto"))
        matched_df = projects_mentioning(draft, unit_keys_df, ["unidade"]).rows(
            "portfolio"
        )
    assert bag(matched_df, "codigo_projeto") == Counter([("p7",)])
    assert count_shuffled_rows("kind", *written) < ROWS + FEW
    with TableSet(spark, str(tmp_path)).change() as draft:
        matched_df = projects_mentioning(
            draft, unit_keys_df.union(company_keys_df)
        ).rows("portfolio")
    assert bag(matched_df, "codigo_projeto") == Counter([("p7",), ("p8",)])


def test_adjusted_sums_are_written_without_extra_shuffle(spark, written, tmp_path):
    sums_df = spark.range(ROWS).selectExpr("id", "1L AS links")
    with TableSet(spark, str(tmp_path)).change() as draft:
        draft.facts = {"buckets": 2, "shuffle_hash": True}
        draft.replace("sums", sums_df, key_bucket_layout(draft, "id"))
        written.clear()
        adjust_sums(draft, "sums", ["id"], sums_df.filter("id < 10"))
    assert count_shuffled_rows("_part", *written) == 0
    assert bag(draft.read("sums"), "links") == Counter({(1,): ROWS - 10, (2,): 10})


def test_titles_are_shuffled_once_when_units_cannot_be_broadcast(
    spark, data_dir, as_if_large
):
    basis = ReportBasis(read_inputs(spark, data_dir), CURRENT_PERIOD)
    assert count_shuffled_rows("titulo_publico", basis.contracted) == ROWS


def test_small_lookup_text_columns_are_joined_after_shuffles(spark, tmp_path):
    tables = messy_tables(seed=1)
    # Pad the links table with synthetic links to unknown projects so it is larger than the lookup tables.
    padding = [
        {"linha": 10**6 + n, "codigo_projeto": f"absent {n}"} for n in range(10 * ROWS)
    ]
    input_dir = write_inputs(
        tmp_path,
        **tables | {"projetos_empresas": tables["projetos_empresas"] + padding},
    )
    inputs = read_inputs(spark, input_dir)
    broadcast_threshold = max(
        map(estimated_bytes, (inputs.municipios, inputs.cnae, inputs.info_unidades))
    )
    with setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", str(broadcast_threshold)
    ):
        shared_basis = build_shared_basis(inputs, CURRENT_PERIOD)
        standalone_basis = ReportBasis(inputs, CURRENT_PERIOD)
        assert not {"cod_municipio", "nome_subclasse"} & set(
            shared_basis.partner_blocks.described.columns
        )
        assert (
            count_shuffled_rows("unit_no_municipio", standalone_basis.contracted) == 0
        )
        for report in REPORTS:
            for basis in (shared_basis, standalone_basis):
                assert_matches_sql(
                    report.build(basis), input_dir, get_job_sql(report.name)
                )


def test_corrected_sheet_is_diffed_per_bucket_without_shuffle(
    spark, data_dir, written, tmp_path
):
    table_name = "informacoes_empresas"
    table_set = TableSet(spark, str(tmp_path))
    original_df = read_inputs(spark, data_dir).informacoes_empresas
    with table_set.change() as draft:
        draft.facts = {"buckets": 2, "shuffle_hash": True}
        draft.replace(table_name, original_df, key_bucket_layout(draft, "cnpj"))
        draft.replace("info_unidades", read_inputs(spark, data_dir).info_unidades)
    with table_set.change() as draft:
        edited_df = original_df.replace("c7", None, "cnpj").union(
            original_df.filter("cnpj = 'c8'")
        )
        corrected_df = draft.replace(
            table_name, edited_df, key_bucket_layout(draft, "cnpj")
        )
        written.clear()
        keys_df = corrected_keys(table_set.current(), {table_name: corrected_df})
    assert bag(keys_df, "key") == Counter([("c7",), (None,), ("c8",)])
    assert count_shuffled_rows("empresa", *written) == 0


def test_initial_load_shuffles_titles_only_on_write(spark, data_dir, written, tmp_path):
    materialized = MaterializedReport(spark, str(tmp_path))
    materialized.start(
        read_inputs(spark, data_dir), read_arrivals(spark, data_dir), CURRENT_PERIOD
    )
    renamed_dfs = [
        df.withColumnRenamed("proj_09_titulo_projeto", "titulo_publico")
        for df in written
    ]
    assert count_shuffled_rows("titulo_publico", *renamed_dfs) < ROWS + FEW
    assert bag(materialized.report(), "proj_09_titulo_projeto") == Counter(
        {(None,): ROWS - 1, ("revised",): 1}
    )

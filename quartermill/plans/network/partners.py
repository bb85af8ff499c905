"""Company partnerships through shared projects, and entity resolution across tax IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.text import TAX_ID_DIGITS, digits, name_key
from quartermill.operators.connectivity import (
    find_connected_components,
    breadth_first_search,
)
from quartermill.operators.similarity import find_similar_sets
from quartermill.plans import entities
from quartermill.sources.tables import read_table
from quartermill.storage import stage

# Number of leading tax ID digits shared by all branches of a company.
CNPJ_ROOT_DIGITS = 8


def _read_project_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    links = entities.Links(read_table(spark, data_dir, "projetos_empresas")).pairs
    return stage(links.selectExpr("cnpj AS member", "codigo_projeto AS key"), "links")


def partner_pairs(spark: SparkSession, data_dir: str, min_shared: int = 2) -> DataFrame:
    """Find pairs of companies that share at least ``min_shared`` projects."""
    links = read_table(spark, data_dir, "projetos_empresas").selectExpr(
        "cnpj AS owner", "codigo_projeto AS item"
    )
    pairs = find_similar_sets(links, min_shared)
    return pairs.toDF(
        "cnpj_a", "cnpj_b", "shared_projects", "projects_a", "projects_b", "jaccard"
    )


def partner_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's connected component, identified by its lowest tax ID, with company and project counts."""
    components = find_connected_components(_read_project_memberships(spark, data_dir))
    return components.toDF("cnpj", "network_id", "company_count", "project_count")


def partner_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's hop count and predecessor on a shortest path from the company with the most projects."""
    memberships = _read_project_memberships(spark, data_dir)
    companies = memberships.groupBy("member").count()
    source_node = companies.orderBy(F.desc("count"), "member").limit(1)
    distances = companies.join(
        breadth_first_search(memberships, source_node), "member", "left"
    )
    return distances.selectExpr("member AS cnpj", "hops", "via AS via_cnpj")


def company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tax IDs of the same company by matching transitively on CNPJ root, or on normalized name and state."""
    cnpj_digits = digits("cnpj")
    cnpj_root = F.when(
        F.length(cnpj_digits) == TAX_ID_DIGITS,
        F.left(cnpj_digits, F.lit(CNPJ_ROOT_DIGITS)),
    )
    name_state = F.concat(name_key("empresa"), F.lit("/"), "uf")
    # An ID that neither rule covers needs a fallback key to form a singleton group.
    fallback = F.concat(F.lit("="), "cnpj")
    match_keys = (
        read_table(spark, data_dir, "informacoes_empresas")
        .select(
            F.col("cnpj").alias("member"),
            F.explode(F.array(F.coalesce(cnpj_root, fallback), name_state)).alias(
                "key"
            ),
        )
        .dropna()
    )
    return find_connected_components(stage(match_keys, "ties")).selectExpr(
        "member AS cnpj", "group_id", "group_size"
    )

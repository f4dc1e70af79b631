"""Group the organisation codes that a provider has used over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from care_trends.operators.joins import lookup_join, salted_join
from care_trends.storage import checkpoint

_LABEL = ["parent_org", "org_name"]


def build_code_lineages(observations_df: DataFrame) -> DataFrame:
    """Group codes that are linked, directly or transitively, by a shared name within a region.

    Each code is linked only to the lowest code for each of its names, so the edge count is linear
    rather than quadratic in the number of codes sharing a name.
    """
    labels_df = checkpoint(observations_df.select("org_code", *_LABEL).distinct())
    non_null_df = labels_df.dropna(subset=_LABEL)
    min_codes_df = (
        non_null_df.groupBy(*_LABEL)
        .agg(F.min("org_code").alias("other"), count("*").alias("n_bearers"))
        .filter("n_bearers > 1")
    )
    edges = lookup_join(non_null_df, checkpoint(min_codes_df), _LABEL).selectExpr(
        "org_code AS node", "other"
    )
    components_df = connected_components(edges)
    component_stats_df = components_df.groupBy("component").agg(
        F.min("node").alias("lineage_code"), count("*").alias("n_codes")
    )
    lineages_df = salted_join(
        components_df, component_stats_df, ["component"]
    ).withColumnRenamed("node", "org_code")
    return (
        labels_df.select("org_code")
        .distinct()
        .join(lineages_df, "org_code", "left")
        .selectExpr(
            "org_code",
            "coalesce(lineage_code, org_code) AS lineage_code",
            "coalesce(n_codes, 1) AS n_codes",
        )
    )


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Label each node in a (``node``, ``other``) edge list with its ``component`` representative.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into its
    lowest-hash neighbour unless its own hash is lower. On average, each iteration removes a
    constant fraction of the nodes in any graph, so a chain of n nodes takes about log n iterations.
    """
    mappings = []
    edges = _checkpoint_edges(raw_edges)
    while not edges.isEmpty():
        mapping_df = checkpoint(_lowest_hash_neighbour(edges, len(mappings)))
        mappings.append(mapping_df)
        edges = _checkpoint_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "node", mapping_df), "other", mapping_df
            )
        )

    if not mappings:
        return edges.selectExpr("node", "other AS component")
    # Compose the mappings in reverse so each join is only as large as that iteration's graph.
    components_df = mappings.pop()
    for mapping_df in reversed(mappings):
        components_df = checkpoint(
            _relabel_nodes(mapping_df, "component", components_df)
        )
    return components_df


def _checkpoint_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("node <> other").selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return checkpoint(canonical_edges.distinct())


def _lowest_hash_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_node_sql = (
        f"if(xxhash64({seed}, node) < xxhash64({seed}, other), node, other)"
    )
    return (
        edges.selectExpr(
            "explode(array(node, other)) AS end", f"{min_hash_node_sql} AS choice"
        )
        .groupBy(col("end").alias("node"))
        .agg(expr(f"min_by(choice, xxhash64({seed}, choice)) AS component"))
    )


def _relabel_nodes(df: DataFrame, col_name: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each node in ``col_name`` with its component from ``mapping_df``, if it has one."""
    targets_df = mapping_df.selectExpr(f"node AS {col_name}", "component AS target")
    joined_df = lookup_join(df, targets_df, [col_name], "left")
    return joined_df.withColumn(col_name, coalesce("target", col_name)).drop("target")

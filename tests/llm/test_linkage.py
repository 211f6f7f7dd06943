from pyspark.sql import functions as F

from linepulse.llm import linkage
from tests.compare import to_sorted_tuples


def run_sharded_linkage(spark, num_nodes, link_condition):
    """Link one group in shards of ten; return its components and each search's input row count."""
    search_row_counts = []

    def find_edges(tiles_df):
        search_row_counts.append(tiles_df.count())
        left_df = tiles_df.selectExpr("tile", "node AS a", "on_left AS side")
        right_df = tiles_df.selectExpr("tile", "node AS b", "on_left")
        pairs_df = left_df.join(right_df, "tile").filter(
            "side != on_left OR tile.left = tile.right"
        )
        return pairs_df.filter(link_condition).selectExpr("a AS node", "b AS reaches")

    nodes_df = spark.range(num_nodes).selectExpr("id AS node", "0 AS place")
    components_df = linkage.find_linked_components(
        nodes_df, ["place"], F.lit(0.1), find_edges
    )
    return to_sorted_tuples(components_df, "node", "component"), search_row_counts


def test_fully_connected_group_needs_one_search_with_bounded_replication(spark):
    components, (row_count,) = run_sharded_linkage(spark, 500, "true")
    assert components == [(n, 0) for n in range(500)]
    assert row_count <= 4 * 500


def test_finds_sparse_edges_alongside_large_component(spark):
    link_condition = (
        "greatest(a, b) < 490 OR (a BETWEEN 490 AND 494 AND b = a - 400) OR a + b = 995"
    )
    components, (_, row_count) = run_sharded_linkage(spark, 500, link_condition)
    assert components == [
        *((n, 0) for n in range(495)),
        (496, 496),
        (497, 497),
        (498, 497),
        (499, 496),
    ]
    assert row_count <= 3 * 500

"""Tests for computing statistics for all trees in a single pass over the data."""

from starcast.operators import tree_passes
from starcast.operators.trees import Node

TREES = [
    [Node(1, leaf_value=3.0)],
    [
        *(Node(1, "x", 1.0), Node(2, leaf_value=-1.0), Node(3, "y", 0.5)),
        *(Node(6, leaf_value=0.0), Node(7, leaf_value=1.0)),
    ],
    [
        *(Node(1, "y", 0.0), Node(2, "x", 1.0), Node(4, leaf_value=0.5)),
        *(Node(5, leaf_value=0.0), Node(3, leaf_value=0.0)),
    ],
]


def rows_of(spark):
    stars_expr = "array(2D, 2D, 3D, 4D)[int(id % 4)] AS stars"
    return spark.range(0, 20_004, 1, 3).selectExpr(
        "id % 4 AS x", "id % 2 AS y", stars_expr
    )


def test_counts_rows_per_node_for_trees_of_different_shapes(spark):
    assert tree_passes.count_rows_per_node(TREES, rows_of(spark), ["x", "y"]) == [
        {1: 20_004},
        {1: 20_004, 2: 10_002, 3: 10_002, 6: 5001, 7: 5001},
        {1: 20_004, 2: 10_002, 3: 10_002, 4: 5001, 5: 5001},
    ]


def test_staged_mse_uses_cumulative_tree_predictions(spark):
    df = rows_of(spark)
    assert tree_passes.compute_staged_mse(TREES, df, ["x", "y"]) == [0.75, 0.0, 0.0625]
    assert (
        tree_passes.compute_staged_mse(TREES, df.filter("x < 0"), ["x", "y"])
        == [None] * 3
    )

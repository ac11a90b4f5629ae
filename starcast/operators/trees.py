"""Tree node types and conversion to and from MLlib's gradient-boosted tree model."""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import Any, NamedTuple
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.sources import files
from starcast.sources.scratch import new_scratch_path, short_lived

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")

# Schemas of the two Parquet tables in a saved MLlib ensemble.
_TREE_METADATA_SCHEMA = "_1 int, _2 string, _3 double"
_NODE_DATA_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double,"
    " impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int,"
    " rightChild: int, split: struct<featureIndex: int,"
    " leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


class Node(NamedTuple):
    """A split or leaf. ``number`` is the node id: the root is 1, and n has children 2n and 2n + 1.

    Values that are missing or at most ``threshold`` go left. A prediction is the sum of the
    ``leaf_value`` reached in each tree.
    """

    number: int
    feature: str | None = None
    threshold: float | None = None
    leaf_value: float | None = None

    @property
    def is_leaf(self) -> bool:
        return self.feature is None

    @property
    def path(self) -> list[int]:
        """The node ids from this node up to the root."""
        return [self.number >> shift for shift in range(self.number.bit_length())]


class FittedNode(NamedTuple):
    """A node's sampled row count and leaf value, plus the gain and split for internal nodes.

    ``split`` is a (feature index, threshold index) pair.
    """

    rows: int
    value: float
    gain: float = -1.0
    split: tuple[int, int] | None = None


def to_mllib_model(
    spark: SparkSession,
    trees: Sequence[Mapping[int, FittedNode]],
    thresholds: Sequence[Sequence[float]],
    params: Mapping[str, Any],
) -> GBTRegressionModel:
    """Build an MLlib model from trees that map node ids to nodes.

    The only way to construct one is to write the trees in MLlib's persistence format and load them.
    """

    def to_json(name: str, param_map: Mapping[str, Any], **extra: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{name}",
            "uid": f"{name}_{uuid4().hex}",
        }
        version = {"timestamp": 0, "sparkVersion": spark.version}
        return json.dumps(
            header | version | {"paramMap": param_map, "defaultParamMap": {}} | extra
        )

    tree_metadata = [
        (i, to_json("DecisionTreeRegressionModel", {}), 1.0) for i in range(len(trees))
    ]
    nodes = [
        (i, node)
        for i, tree in enumerate(trees)
        for node in _serialize_nodes(tree, thresholds)
    ]
    sizes = {"numFeatures": len(thresholds), "numTrees": len(trees)}
    contents = {
        "metadata": to_json("GBTRegressionModel", params, **sizes).encode(),
        "treesMetadata": _to_parquet_bytes(tree_metadata, _TREE_METADATA_SCHEMA),
        "data": _to_parquet_bytes(nodes, _NODE_DATA_SCHEMA),
    }
    with short_lived(spark):
        path = new_scratch_path(spark, "trees")
        for name, content in contents.items():
            files.write_bytes(spark, f"{path}/{name}/part-00000", content)
        return GBTRegressionModel.read().session(spark).load(path)


def read_trees(model: GBTRegressionModel, features: Sequence[str]) -> list[list[Node]]:
    """Parse all trees from ``toDebugString``, the only place where PySpark exposes nodes."""
    matches = _NODE_PATTERN.finditer(model.toDebugString)
    trees = []
    for weight in model.treeWeights:
        nodes, stack = [], [1]
        while stack:
            node_id, (feature, threshold, value) = stack.pop(), next(matches).groups()
            if value is None:
                nodes.append(Node(node_id, features[int(feature)], float(threshold)))
                stack += [2 * node_id + 1, 2 * node_id]
            else:
                nodes.append(Node(node_id, leaf_value=weight * float(value)))
        trees.append(nodes)
    return trees


def _serialize_nodes(
    tree: Mapping[int, FittedNode], thresholds: Sequence[Sequence[float]]
) -> Iterator[tuple]:
    """Yield MLlib node records in preorder. Impurity is unused, so it is set to zero."""
    indices = {node_id: index for index, node_id in enumerate(sorted(tree, key=bin))}
    for node_id, index in indices.items():
        row_count, value, gain, split = tree[node_id]
        children = indices.get(2 * node_id, -1), indices.get(2 * node_id + 1, -1)
        split_data = (
            (split[0], [thresholds[split[0]][split[1]]], -1) if split else (-1, [], -1)
        )
        moments = [row_count * value**power for power in range(3)]
        yield index, value, 0.0, moments, row_count, gain, *children, split_data


def _to_parquet_bytes(rows: list[tuple], schema: str) -> bytes:
    struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
    buffer = pa.BufferOutputStream()
    pq.write_table(pa.Table.from_struct_array(pa.array(rows, struct_type)), buffer)
    return buffer.getvalue().to_pybytes()

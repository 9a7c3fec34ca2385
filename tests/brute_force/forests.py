"""Reference decision tree traversal over a node table, one input row at a time."""

from collections import Counter, defaultdict
from itertools import pairwise
from statistics import fmean


def group_nodes_by_tree(nodes) -> dict[int, dict[int, dict]]:
    trees = defaultdict(dict)
    for node in nodes.toArrow().to_pylist():
        trees[node["tree_no"]][node["node_id"]] = node
    return trees


def get_children(tree: dict, node: dict) -> list[dict]:
    return [tree[node["left_id"]], tree[node["right_id"]]] if node["feature"] else []


def depth_of(tree: dict, node_id: int = 0) -> int:
    depths = [
        1 + depth_of(tree, child["node_id"])
        for child in get_children(tree, tree[node_id])
    ]
    return max(depths, default=0)


def get_decision_path(tree: dict, features: dict) -> list[dict]:
    path = [tree[0]]
    while (node := path[-1])["feature"]:
        path.append(
            get_children(tree, node)[features[node["feature"]] > node["threshold"]]
        )
    return path


def explain_prediction(trees: dict, features: dict) -> tuple[Counter, float, float]:
    """Return the per-feature contributions, the baseline and the prediction."""
    paths = [get_decision_path(tree, features) for tree in trees.values()]
    contributions = Counter()
    for path in paths:
        for parent, child in pairwise(path):
            contributions[parent["feature"]] += (
                child["node_value"] - parent["node_value"]
            ) / len(paths)
    return contributions, *[
        fmean(path[index]["node_value"] for path in paths) for index in (0, -1)
    ]

"""In-memory reference implementations used to verify the distributed graph algorithms."""

from collections import Counter
from itertools import combinations

import numpy as np

from tests.building import get_distinct_values


def count_cooccurrences(articles, column, least=1):
    counts = Counter(
        pair
        for row in articles
        for pair in combinations(sorted(get_distinct_values(row, column)), 2)
    )
    return {pair: weight for pair, weight in counts.items() if weight >= least}


def exact_page_rank(edges):
    """Solve the PageRank linear system and return each node's degree, weighted degree and score."""
    index = {
        node: i for i, node in enumerate({node for pair in edges for node in pair})
    }
    weights = np.zeros((len(index), len(index)))
    for (a, b), weight in edges.items():
        weights[index[a], index[b]] = weights[index[b], index[a]] = weight
    teleport = np.full(len(index), 0.15 / len(index))
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * weights / weights.sum(0), teleport
    )
    return {
        node: (np.count_nonzero(weights[i]), weights[i].sum(), scores[i])
        for node, i in index.items()
    }


def modularity(edges, get_community):
    volumes = Counter()
    internal_weight = 0
    total_weight = sum(edges.values())
    for (a, b), weight in edges.items():
        volumes[get_community(a)] += weight
        volumes[get_community(b)] += weight
        internal_weight += weight * (get_community(a) == get_community(b))
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def find_connected_components(nodes, edges):
    """Return the connected components as sets of nodes."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def groups(labelled_items):
    """Group (item, label) pairs by label and return the sets of items."""
    by_label = {}
    for item, label in labelled_items:
        by_label.setdefault(label, set()).add(item)
    return set(map(frozenset, by_label.values()))

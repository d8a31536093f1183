"""Brute-force reference implementation of node degrees and connected components."""

from collections.abc import Iterable


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to its degree and component ID (the smallest node in its component)."""
    neighbours = {node: set() for node in nodes}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack.extend(neighbours[node])
    return {node: (len(neighbours[node]), component_ids[node]) for node in neighbours}

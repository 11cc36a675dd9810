"""Brute-force reference implementations of operators that cannot be expressed in SQL."""


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def match_greedily(candidates):
    """Greedily select one-to-one ``(left, right)`` pairs from ``(cost, left, right)`` tuples."""
    pairs = {}
    for _, left, right in sorted(candidates):
        if left not in pairs and right not in pairs.values():
            pairs[left] = right
    return set(pairs.items())


def find_component_roots(edges):
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for edge in edges for node in edge}
    while any(roots[src] != roots[dst] for src, dst in edges):
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots

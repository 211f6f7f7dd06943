"""Brute-force reference implementation of connected components and node degrees."""

from itertools import combinations


def reference_components(items: dict, are_linked) -> dict:
    """Map each key to (smallest key in its connected component, degree)."""
    component, degrees = {key: key for key in items}, dict.fromkeys(items, 0)
    for left, right in combinations(items, 2):
        if are_linked(items[left], items[right]):
            degrees[left] += 1
            degrees[right] += 1
            low, high = sorted((component[left], component[right]))
            if low != high:
                component = {
                    key: low if root == high else root
                    for key, root in component.items()
                }
    return {key: (component[key], degrees[key]) for key in items}

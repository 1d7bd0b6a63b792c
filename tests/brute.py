"""Small, obviously-correct graph searches in plain Python, for checking the Spark jobs.

These hold the whole graph in memory and are only meant for test-sized tables.
"""

from __future__ import annotations

from collections import defaultdict


def adjacency(edges) -> dict[int, set[int]]:
    adj: dict[int, set[int]] = defaultdict(set)
    for s, d in edges:
        if s != d:
            adj[s].add(d)
            adj[d].add(s)
    return adj


def vertex_set(author_ids, edges) -> set[int]:
    vs = set(author_ids)
    for s, d in edges:
        vs.add(s)
        vs.add(d)
    return vs


def bfs_paths(adj, source: int, depth_max: int | None = None) -> dict[int, list[int]]:
    """Vertex -> lexicographically smallest shortest path from ``source``."""
    paths = {source: [source]}
    level = [source]
    depth = 0
    while level and (depth_max is None or depth < depth_max):
        cand: dict[int, list[int]] = {}
        for p in level:
            for v in adj.get(p, ()):
                if v in paths:
                    continue
                path = paths[p] + [v]
                if v not in cand or path < cand[v]:
                    cand[v] = path
        paths.update(cand)
        level = list(cand)
        depth += 1
    return paths


def distance_status(adj, vertices, id1, id2, depth_max):
    """(distance, status) under the library's rules."""
    if id1 is None or id2 is None or id1 not in vertices or id2 not in vertices:
        return None, "unknown_author"
    paths = bfs_paths(adj, id1, depth_max)
    if id2 in paths:
        return len(paths[id2]) - 1, "found"
    deepest = max(len(p) - 1 for p in paths.values())
    return None, ("depth_limit" if deepest >= depth_max else "disconnected")


def components(vertices, adj) -> dict[int, int]:
    comp = {}
    for v in sorted(vertices):
        if v in comp:
            continue
        stack, members = [v], []
        comp[v] = v
        while stack:
            x = stack.pop()
            members.append(x)
            for y in adj.get(x, ()):
                if y not in comp:
                    comp[y] = v
                    stack.append(y)
    return comp

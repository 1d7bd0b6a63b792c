"""Traversal jobs against a brute-force search over the same saved graph."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from coauthor_graph import jobs
from coauthor_graph.plans import traverse
from coauthor_graph.sources import tables
from tests import brute
from tests.helpers import duck


@pytest.fixture(scope="module")
def saved(sf001):
    con = duck(sf001)
    authors = con.sql("select id, name from saved_authors").fetchall()
    edges = con.sql("select src, dest from saved_collabs").fetchall()
    requests = con.sql("select request_id, author1, author2, depth_max from distance_requests").fetchall()
    adj = brute.adjacency(edges)
    verts = brute.vertex_set([a for a, _ in authors], edges)
    by_name = {}
    for i, n in authors:
        by_name[n] = min(i, by_name.get(n, i))
    return {"authors": authors, "adj": adj, "verts": verts, "by_name": by_name, "requests": requests}


@pytest.fixture(scope="module")
def graph(spark, sf001):
    return traverse.prepare_graph(tables.saved_authors(spark, sf001), tables.saved_collabs(spark, sf001))


def test_bfs_tree_matches_brute_force(spark, sf001, saved):
    got = {(r.source, r.id): (r.depth, r.parent, list(r.path)) for r in jobs.bfs_tree(spark, sf001).collect()}
    sources = {saved["by_name"][a1] for _, a1, _, _ in saved["requests"] if a1 in saved["by_name"]}
    want = {}
    for s in sources:
        for v, path in brute.bfs_paths(saved["adj"], s, 3).items():
            want[(s, v)] = (len(path) - 1, path[-2] if len(path) > 1 else None, path)
    assert got == want


def test_batch_distance_matches_brute_force(spark, sf001, saved):
    got = {r.request_id: (r.distance, r.status) for r in jobs.batch_distance(spark, sf001).collect()}
    want = {}
    for rid, a1, a2, dm in saved["requests"]:
        dm = 3 if dm is None else dm
        id1, id2 = saved["by_name"].get(a1), saved["by_name"].get(a2)
        want[rid] = brute.distance_status(saved["adj"], saved["verts"], id1, id2, dm)
    assert got == want


def _pairs(saved):
    """A found pair at distance 2 or more, a pair beyond the limit, and a disconnected pair."""
    adj, verts = saved["adj"], saved["verts"]
    names = {i: n for i, n in saved["authors"]}
    src = min(i for i in names if i in adj)
    paths = brute.bfs_paths(adj, src)
    far = max(paths, key=lambda v: (len(paths[v]), -v))
    mid = min((v for v, p in paths.items() if len(p) == 3 and v in names), default=None)
    lonely = min((i for i in names if i not in paths), default=None)
    out = [(names[src], names[mid], 3)] if mid is not None else []
    if far in names and len(paths[far]) > 2:
        out.append((names[src], names[far], len(paths[far]) - 2))
    if lonely is not None:
        out.append((names[src], names[lonely], 5))
    out.append((names[src], "no such author, made up for this test", 3))
    out.append((names[src], names[src], 3))
    return out


def test_pair_queries_match_brute_force(graph, saved):
    adj, verts = saved["adj"], saved["verts"]
    names = {i: n for i, n in saved["authors"]}
    for a1, a2, dm in _pairs(saved):
        id1, id2 = saved["by_name"].get(a1), saved["by_name"].get(a2)
        want_d, want_s = brute.distance_status(adj, verts, id1, id2, dm)
        row = traverse.collab_distance(graph, a1, a2, dm).first()
        assert (row.distance, row.status, row.id1, row.id2) == (want_d, want_s, id1, id2), (a1, a2, dm)
        steps = traverse.collab_path(graph, a1, a2, dm).orderBy("step").collect()
        if want_s == "found":
            path = brute.bfs_paths(adj, id1, dm)[id2]
            assert [r.id for r in steps] == path
            assert [r.name for r in steps] == [names.get(v) for v in path]
            ev = traverse.path_evidence(graph, a1, a2, dm).collect()
            assert sorted({r.hop for r in ev}) == list(range(1, len(path)))
            report = traverse.distance_report(graph, a1, a2, dm).collect()
            assert len(report) == max(len(ev), 1)
        else:
            assert steps == []
            assert traverse.path_evidence(graph, a1, a2, dm).count() == 0
            report = traverse.distance_report(graph, a1, a2, dm).collect()
            assert len(report) == 1 and report[0].hop is None and report[0].status == want_s


def test_distance_is_symmetric(graph, saved):
    for a1, a2, dm in _pairs(saved):
        fwd = traverse.collab_distance(graph, a1, a2, dm).first()
        back = traverse.collab_distance(graph, a2, a1, dm).first()
        assert fwd.distance == back.distance
        if fwd.status == "found":
            assert back.status == "found"


def test_evidence_rows_are_the_joining_edges(spark, sf001, graph, saved):
    con = duck(sf001)
    for a1, a2, dm in _pairs(saved):
        steps = [r.id for r in traverse.collab_path(graph, a1, a2, dm).orderBy("step").collect()]
        if len(steps) < 2:
            continue
        want = []
        for h in range(1, len(steps)):
            x, y = steps[h - 1], steps[h]
            want += [(h,) + tuple(r) for r in con.sql(
                "select a1.name, a2.name, c.title, c.paper_id from saved_collabs c "
                "left join saved_authors a1 on a1.id = c.src left join saved_authors a2 on a2.id = c.dest "
                f"where (c.src = {x} and c.dest = {y}) or (c.src = {y} and c.dest = {x})").fetchall()]
        got = [tuple(r) for r in traverse.path_evidence(graph, a1, a2, dm).collect()]
        assert sorted(got, key=repr) == sorted(want, key=repr)


def test_level_sizes_match_brute_force(spark, sf001, saved):
    src = min(i for i, _ in saved["authors"])
    paths = brute.bfs_paths(saved["adj"], src)
    want = {}
    for p in paths.values():
        want[len(p) - 1] = want.get(len(p) - 1, 0) + 1
    got = {r.depth: r.authors for r in jobs.level_sizes(spark, sf001).collect()}
    assert got == want


def test_components_match_union_find(spark, sf001, saved):
    comp = brute.components(saved["verts"], saved["adj"])
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    got = {r.id: (r.component, r.size) for r in jobs.collab_components(spark, sf001).collect()}
    assert got == {v: (c, sizes[c]) for v, c in comp.items()}


def test_mean_distance_within_bound(spark, sf001, saved):
    adj, verts = saved["adj"], saved["verts"]
    total = n = 0
    for v in verts:
        for p in brute.bfs_paths(adj, v).values():
            if len(p) > 1:
                total += len(p) - 1
                n += 1
    row = jobs.approx_mean_distance(spark, sf001).first()
    assert row.connected_pairs == n
    assert abs(row.mean_distance - total / n) <= 0.05 * total / n


def test_unknown_and_isolated_sources(graph):
    spark = graph.spark
    isolated = graph.vertices.join(graph.adjacency.select(F.col("u").alias("id")), "id", "left_anti").first()
    rows = traverse.bfs_tree(graph, [-12345] + ([isolated.id] if isolated else []), 3).collect()
    if isolated:
        assert [(r.source, r.id, r.depth, r.parent, list(r.path)) for r in rows] == [
            (isolated.id, isolated.id, 0, None, [isolated.id])]
    else:
        assert rows == []
    assert spark is not None


def test_adjacency_keeps_its_partitioning(graph):
    plan = graph.adjacency._jdf.queryExecution().executedPlan()
    assert "hashpartitioning(u" in plan.outputPartitioning().toString()


def test_salted_hubs_give_the_same_tree(spark, sf001, graph):
    salted = traverse.prepare_graph(tables.saved_authors(spark, sf001), tables.saved_collabs(spark, sf001),
                                    rows_per_salt=5)
    assert salted.hubs.count() > 0
    assert salted.adjacency.select("u", "v").exceptAll(graph.adjacency.select("u", "v")).isEmpty()
    sources = [r.u for r in salted.hubs.orderBy("u").limit(2).collect()]
    want = sorted(map(tuple, traverse.bfs_tree(graph, sources, 3).collect()))
    got = sorted(map(tuple, traverse.bfs_tree(salted, sources, 3).collect()))
    assert got == want


def test_two_sided_distance_matches_brute_force(graph, saved):
    adj, verts = saved["adj"], saved["verts"]
    src = min(i for i in verts if i in adj)
    paths = brute.bfs_paths(adj, src)
    far = max(paths, key=lambda v: (len(paths[v]), -v))
    d_far = len(paths[far]) - 1
    lonely = min((i for i in verts if i not in paths), default=None)
    cases = [(src, far, d) for d in (0, 1, d_far - 1, d_far, d_far + 2)]
    if lonely is not None:
        cases += [(src, lonely, 2), (lonely, src, 2), (src, lonely, d_far + 3)]
    for _, a1, a2, dm in saved["requests"]:
        id1, id2 = saved["by_name"].get(a1), saved["by_name"].get(a2)
        if id1 is not None and id2 is not None and id1 != id2:
            cases.append((id1, id2, 3 if dm is None else dm))
    for id1, id2, dm in cases:
        got = traverse.pair_search(graph, id1, id2, dm)
        assert (got.distance, got.status) == brute.distance_status(adj, verts, id1, id2, dm), (id1, id2, dm)


def random_graph(seed):
    """Made-up edges: a dense part, a chain, a star, some islands and authors without any."""
    rng = random.Random(seed)
    edges = [(rng.randrange(25), rng.randrange(25)) for _ in range(35)]
    edges += [(i, i + 1) for i in range(30, 42)] + [(50, i) for i in range(51, 60)] + [(24, 30)] * (seed % 2) + [(70, 71), (71, 72), (72, 72)]
    return edges, [*range(60), *range(70, 76)]


@pytest.mark.parametrize("seed", [1, 2])
def test_batch_of_all_pairs_matches_brute_force(spark, seed):
    edges, ids = random_graph(seed)
    graph = traverse.prepare_graph(
        spark.createDataFrame([(i, f"n{i}") for i in ids], "id bigint, name string"),
        spark.createDataFrame([(a, b, "p", None) for a, b in edges], "src bigint, dest bigint, paper_id string, title string"))
    adj, verts = brute.adjacency(edges), brute.vertex_set(ids, edges)
    pairs = [(a, b, d) for a in ids for b in ids for d in {(a + b) % 8, (a * b) % 5}]
    requests = spark.createDataFrame([(i, f"n{a}", f"n{b}", d) for i, (a, b, d) in enumerate(pairs)],
                                     "request_id bigint, author1 string, author2 string, depth_max int")
    got = {r["request_id"]: r for r in traverse.batch_distance(graph, requests, with_paths=True).collect()}
    paths = {a: brute.bfs_paths(adj, a) for a in ids}
    assert len(got) == len(pairs)
    for i, (a, b, d) in enumerate(pairs):
        assert (got[i]["distance"], got[i]["status"]) == brute.distance_status(adj, verts, a, b, d), (a, b, d)
        assert got[i]["path"] == (paths[a][b] if got[i]["status"] == "found" else None), (a, b, d)


def test_a_batch_searches_half_the_way(spark, monkeypatch):
    """Two ends of a tree with many branches meet before either has seen the other's half."""
    edges = [(i, 3 * i + k) for i in range(364) for k in (1, 2, 3)]
    graph = traverse.prepare_graph(
        spark.createDataFrame([(i, f"n{i}") for i in range(1093)], "id bigint, name string"),
        spark.createDataFrame([(a, b, "p", None) for a, b in edges], "src bigint, dest bigint, paper_id string, title string"))
    rows, grown = [], traverse._next_level

    def counted(*args):
        level = grown(*args)
        rows.append(level.count())
        return level

    monkeypatch.setattr(traverse, "_next_level", counted)
    pair = spark.createDataFrame([(1, 121, 4)], "id1 bigint, id2 bigint, limit int")
    assert traverse.pair_answers(graph, pair).first()["distance"] == 5 - 1
    # All within four hops of the first end would be 175 vertices.
    assert sum(rows) < 40


@pytest.mark.parametrize("ways", [(), (traverse.PATH,)])
def test_ways_to_one_vertex_are_merged_before_the_seen_ones_are_dropped(spark, ways):
    authors = spark.createDataFrame([(i, str(i)) for i in range(4)], "id bigint, name string")
    edges = spark.createDataFrame([(0, 1, "p", "t"), (0, 2, "p", "t"), (1, 3, "p", "t"), (2, 3, "p", "t")], "src bigint, dest bigint, paper_id string, title string")
    graph = traverse.prepare_graph(authors, edges)
    start = traverse._first_level(graph, spark.createDataFrame([(0, 2)], "source bigint, limit int"), ways)
    level = traverse._next_level(graph, start, [start], ways)
    plan = level._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftAnti") < plan.index("Aggregate [source")
    assert {r.id for r in level.collect()} == {1, 2}


@pytest.mark.parametrize("depth_max", [0, 1, 3, 50, None])
def test_trees_of_many_sources_stay_in_their_blocks(spark, monkeypatch, depth_max):
    # Two busy authors, some links among the others, and a group apart.
    draw = random.Random(5)
    pairs = [(0, v) for v in range(2, 30)] + [(v, 1) for v in range(20, 50)] + [(60, 61), (61, 62), (62, 62)]
    pairs += [(draw.randrange(2, 60), draw.randrange(2, 60)) for _ in range(40)]
    authors = spark.createDataFrame([(i, str(i)) for i in range(65)], "id bigint, name string")
    edges = spark.createDataFrame([(a, b, "p", "t") for a, b in pairs], "src bigint, dest bigint, paper_id string, title string")
    graph = traverse.prepare_graph(authors, edges, rows_per_salt=10)
    plans, save = [], traverse.checkpoint_counted

    def watched(df):
        plans.append(df._jdf.queryExecution())
        return save(df)

    monkeypatch.setattr(traverse, "checkpoint_counted", watched)
    sources = [*range(0, 65, 3), 61, 1, 1, 999]
    tree = traverse.bfs_tree(graph, sources, depth_max)
    plans.append(tree._jdf.queryExecution())
    adj, want = brute.adjacency(pairs), {}
    for s in set(sources) - {999}:
        for v, path in brute.bfs_paths(adj, s, depth_max).items():
            want[s, v] = (len(path) - 1, path[-2] if len(path) > 1 else None, path)
    rows = tree.collect()
    assert {(r.source, r.id): (r.depth, r.parent, r.path) for r in rows} == want
    assert len(rows) == len(want)
    # No row of a later level is shuffled by its source and vertex.
    assert not [p for p in plans if re.search(r"Exchange hashpartitioning\([^)]*source#\d+L, id#", p.executedPlan().toString())]

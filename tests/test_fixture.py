"""Golden tests on a hand-made nine-paper corpus with the awkward cases spelled out.

All names, titles and ids here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import functions as F

from coauthor_graph.operators import build, search
from coauthor_graph.plans import traverse

PAPERS = [
    # seq, paper_id, title, authors, categories
    (0, "1901.00001v1", "Graph limits", ["Ann", "Bo", "Cy"], ["stat.ML", "stat.TH"]),
    (1, "1901.00002v2", "Load forecasts", ["Di", "Bo"], ["stat.AP"]),
    (2, "math/0601003v1", "Solo notes", ["Eve"], ["math.ST"]),
    (3, "1901.00004v1", "Graph cuts", ["Cy", "Di"], ["stat.ML"]),
    (4, "1901.00005v1", "Sparse graphs", ["Di", "Fay"], ["stat.ME"]),
    (5, "1901.00006v1", "Twin bylines", ["Gus", "ann", "Gus"], ["stat.CO"]),
    (6, "1901.00007v1", "Reply on LSTM", ["Bo", "Ann"], ["stat.OT"]),
    (7, "1901.00008v1", "Tail bounds", ["Fay", "Hal"], ["stat.TH"]),
    (8, "noabs", "Anonymous", [], []),
]
SCHEMA = (
    "seq bigint, entry_id string, title string, summary string, published timestamp, updated timestamp, "
    "authors array<string>, categories array<string>, primary_category string, comment string"
)


def _entry_id(pid: str) -> str:
    return pid if pid == "noabs" else "http://example.org/abs/" + pid


def _rows():
    out = []
    for seq, pid, title, authors, cats in PAPERS:
        when = dt.datetime(2019, 1, 1 + seq)
        summary = "An LSTM study." if seq == 1 else None
        out.append((seq, _entry_id(pid), title, summary, when, when, authors, cats,
                    cats[0] if cats else "none", None))
    return out


@pytest.fixture(scope="module")
def papers(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


@pytest.fixture(scope="module")
def graph(spark, papers):
    authors = build.author_dictionary(papers)
    edges = build.edge_list(build.collab_edges(papers))
    return traverse.prepare_graph(authors, edges)


def test_dictionary_ids_follow_first_appearance(papers):
    got = sorted((r.id, r.name) for r in build.author_dictionary(papers).collect())
    assert got == list(enumerate(["Ann", "Bo", "Cy", "Di", "Eve", "Fay", "Gus", "ann", "Hal"]))


def test_edges_keep_byline_order_self_loops_and_repeats(papers):
    got = sorted((r.src, r.dest) for r in build.collab_edges(papers).collect())
    want = sorted([(0, 1), (0, 2), (1, 2), (3, 1), (2, 3), (3, 5), (6, 7), (6, 6), (7, 6), (1, 0), (5, 8)])
    assert got == want
    assert build.authorships(papers).count() == 17
    assert build.adjacency(build.edge_list(build.collab_edges(papers))).count() == 16


def test_paper_ids(papers):
    got = {r.seq: r.paper_id for r in build.authorships(papers).select("seq", "paper_id").distinct().collect()}
    assert got[2] == "math/0601003v1" and got[1] == "1901.00002v2"
    assert papers.select(F.substring_index("entry_id", "/abs/", -1).alias("p")).where("p = 'noabs'").count() == 1


def test_salted_encoding_gives_the_same_edges(papers):
    plain = sorted(tuple(r) for r in build.collab_edges(papers).collect())
    salted = sorted(tuple(r) for r in build.collab_edges(papers, rows_per_salt=1).collect())
    assert plain == salted


@pytest.mark.parametrize("a1, a2, depth, status, distance, path, evidence", [
    ("Ann", "Ann", 3, "found", 0, [0], 0),
    ("Ann", "Bo", 3, "found", 1, [0, 1], 2),
    ("Ann", "Di", 3, "found", 2, [0, 1, 3], 3),
    ("Di", "Hal", 2, "found", 2, [3, 5, 8], 2),
    ("Ann", "Hal", 4, "found", 4, [0, 1, 3, 5, 8], 5),
    ("Gus", "ann", 3, "found", 1, [6, 7], 2),
    ("Ann", "Hal", 3, "depth_limit", None, None, 0),
    ("Ann", "Eve", 10, "disconnected", None, None, 0),
    ("Ann", "Zed", 3, "unknown_author", None, None, 0),
])
def test_distances(graph, a1, a2, depth, status, distance, path, evidence):
    row = traverse.collab_distance(graph, a1, a2, depth).first()
    assert (row.status, row.distance) == (status, distance)
    steps = [r.id for r in traverse.collab_path(graph, a1, a2, depth).orderBy("step").collect()]
    assert steps == (path or [])
    assert traverse.path_evidence(graph, a1, a2, depth).count() == evidence
    report = traverse.distance_report(graph, a1, a2, depth).collect()
    assert len(report) == max(evidence, 1)
    assert {r.status for r in report} == {status}


def test_batch_distance_agrees_with_pair_queries(spark, graph):
    reqs = spark.createDataFrame(
        [(1, "Ann", "Di", None), (2, "Di", "Hal", 2), (3, "Ann", "Hal", 3), (4, "Ann", "Eve", 10),
         (5, "Ann", "Zed", 3), (6, "Ann", "Ann", 0), (7, "Ann", None, 3), (8, "Ann", "Di", None),
         (9, "Bo", "Ann", 0)],
        "request_id bigint, author1 string, author2 string, depth_max int",
    )
    got = {r.request_id: (r.distance, r.status) for r in traverse.batch_distance(graph, reqs).collect()}
    assert got == {
        1: (2, "found"), 2: (2, "found"), 3: (None, "depth_limit"), 4: (None, "disconnected"),
        5: (None, "unknown_author"), 6: (0, "found"), 7: (None, "unknown_author"), 8: (2, "found"),
        9: (None, "depth_limit"),
    }


@pytest.mark.parametrize("pred, seqs", [
    (lambda: search.title_has("graph"), [0, 3]),
    (lambda: search.title_has("graph") & search.in_category("stat.TH"), [0]),
    (lambda: search.title_has("graph") & ~search.in_category("stat.TH"), [3]),
    (lambda: search.title_has("graph cuts"), [3]),
    (lambda: search.any_field_has("LSTM"), [1, 6]),
    (lambda: search.author_has("ann"), [0, 5, 6]),
    (lambda: search.author_has("eve") | search.author_has("hal"), [2, 7]),
])
def test_searches(papers, pred, seqs):
    assert sorted(r.seq for r in papers.where(pred()).collect()) == seqs


def test_paging_and_request_limit(papers):
    page = search.search_page(papers, None, start=2, max_results=4)
    assert [r.seq for r in page.orderBy("rank").collect()] == [2, 3, 4, 5]
    limited = search.harvest_limit(papers, ["stat.ML", "stat.AP", "math.ST", "stat.ME"], request=3)
    assert sorted(r.seq for r in limited.collect()) == [0, 1, 2]


def _page(entries, total=9) -> str:
    parts = [
        '<?xml version="1.0" encoding="UTF-8"?>\n',
        '<feed xmlns="http://www.w3.org/2005/Atom" xmlns:opensearch="http://a9.com/-/spec/opensearch/1.1/">',
        "<updated>2019-02-01T00:00:00-05:00</updated>",
        f"<opensearch:totalResults>{total}</opensearch:totalResults>",
    ]
    for seq, pid, title, authors, cats in entries:
        parts.append("<entry>")
        parts.append(f"<id>{escape(_entry_id(pid))}</id>")
        parts.append(f"<published>2019-01-0{1 + seq}T00:00:00Z</published>")
        parts.append(f"<title>{escape(title)}</title>")
        parts += [f"<author><name>{escape(a)}</name></author>" for a in authors]
        parts += [f'<category term="{c}"/>' for c in cats]
        parts.append("</entry>")
    parts.append("</feed>\n")
    return "".join(parts)

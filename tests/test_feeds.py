"""Feed parsing and harvest reports against Python's own XML parser on the landed pages."""

from __future__ import annotations

import datetime as dt
import xml.etree.ElementTree as ET

import pytest

from coauthor_graph import jobs
from tests.conftest import data_dir
from tests.helpers import duck

ATOM = "{http://www.w3.org/2005/Atom}"
OPENSEARCH = "{http://a9.com/-/spec/opensearch/1.1/}"
EXT = "{http://example.org/schemas/atom}"


def _text(el):
    return None if el is None else (el.text or "").strip()


def _when(s):
    if s is None:
        return None
    t = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def parse(body):
    """(reason, root) of a page body under the library's usability rule."""
    try:
        root = ET.fromstring(body.encode("utf-8"))
    except ET.ParseError:
        return "not_xml", None
    if root.tag != ATOM + "feed":
        return "not_feed", None
    return None, root


def expected_entries(pages):
    out = {}
    for fetch_id, start, body in pages:
        reason, root = parse(body)
        if reason:
            continue
        for pos, e in enumerate(root.findall(ATOM + "entry")):
            eid = _text(e.find(ATOM + "id"))
            pid = None if eid is None else (eid.split("/abs/")[-1])
            cats = [c.get("term") for c in e.findall(ATOM + "category")]
            prim = e.find(EXT + "primary_category")
            out[(fetch_id, pos)] = (
                start + pos, eid, pid, _text(e.find(ATOM + "title")), _text(e.find(ATOM + "summary")),
                _when(_text(e.find(ATOM + "published"))), _when(_text(e.find(ATOM + "updated"))),
                [_text(a.find(ATOM + "name")) or "" for a in e.findall(ATOM + "author")],
                cats or None, None if prim is None else prim.get("term"),
            )
    return out


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def scale(request):
    root = str(data_dir() / request.param)
    con = duck(root)
    pages = con.sql("select fetch_id, start, body from feed_pages").fetchall()
    meta = con.sql("select fetch_id, search_query, start from feed_pages order by fetch_id").fetchall()
    return root, pages, meta


def test_feed_entries_match_python_parser(spark, scale):
    root, pages, _ = scale
    got = {}
    for r in jobs.feed_entries(spark, root).collect():
        got[(r.fetch_id, r.pos)] = (
            r.seq, r.entry_id, r.paper_id, r.title, r.summary,
            r.published.replace(tzinfo=None) if r.published else None,
            r.updated.replace(tzinfo=None) if r.updated else None,
            list(r.authors), None if r.categories is None else list(r.categories), r.primary_category,
        )
    assert got == expected_entries(pages)


def test_summary_and_quarantine_match_python_parser(spark, scale):
    root, pages, _ = scale
    summary = {r.fetch_id: r for r in jobs.feed_summary(spark, root).collect()}
    quarantine = {r.fetch_id: r.reason for r in jobs.feed_quarantine(spark, root).collect()}
    for fetch_id, _, body in pages:
        reason, feed = parse(body)
        row = summary[fetch_id]
        assert row.corrupt == (reason is not None)
        assert quarantine.get(fetch_id) == reason
        if feed is not None:
            assert row.entries == len(feed.findall(ATOM + "entry"))
            assert row.declared_total == int(feed.find(OPENSEARCH + "totalResults").text)


def expected_progress(pages, meta, request=-1):
    bodies = {f: b for f, _, b in pages}
    out, seen, totals, targets = {}, set(), {}, {}
    for fetch_id, q, start in meta:
        reason, feed = parse(bodies[fetch_id])
        entries = 0 if reason else len(feed.findall(ATOM + "entry"))
        if not reason and q not in targets:
            targets[q] = int(feed.find(OPENSEARCH + "totalResults").text)
        new = 0 if (q, start) in seen else entries
        if entries > 0:
            seen.add((q, start))
        totals[q] = totals.get(q, 0) + new
        out[fetch_id] = [q, start, entries, new, totals[q]]
    for fetch_id, q, _ in meta:
        t = targets.get(q)
        if t is not None and request >= 0:
            t = min(t, request)
        out[fetch_id] += [t, None if t is None else out[fetch_id][4] >= t]
    return out


def test_harvest_progress_matches_brute_force(spark, scale):
    root, pages, meta = scale
    for request in (-1, 120):
        got = {r.fetch_id: [r.search_query, r.start, r.entries, r.new_entries, r.running_total, r.target, r.met]
               for r in jobs.harvest_progress(spark, root, request=request).collect()}
        assert got == expected_progress(pages, meta, request)


def test_harvest_build_graph_uses_one_page_per_offset(spark, scale):
    root, pages, meta = scale
    bodies = {f: b for f, _, b in pages}
    chosen = {}
    for fetch_id, q, start in meta:
        if q != "all":
            continue
        reason, feed = parse(bodies[fetch_id])
        if reason or not feed.findall(ATOM + "entry"):
            continue
        chosen.setdefault(start, feed)
    names, edges = {}, []
    for start in sorted(chosen):
        for e in chosen[start].findall(ATOM + "entry"):
            byline = [_text(a.find(ATOM + "name")) or "" for a in e.findall(ATOM + "author")]
            for n in byline:
                names.setdefault(n, len(names))
            eid = _text(e.find(ATOM + "id"))
            for i in range(len(byline)):
                for j in range(i + 1, len(byline)):
                    edges.append((names[byline[i]], names[byline[j]], eid.split("/abs/")[-1],
                                  _text(e.find(ATOM + "title"))))
    got = sorted(tuple(r) for r in jobs.harvest_build_graph(spark, root).collect())
    assert got == sorted(edges)

"""Path templates against a plain version on small trees, and very long urls. All hosts are made up."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter, defaultdict

from coauthor_graph.llm import url_filter

RULES = url_filter.RULES


def plain(urls: list[tuple[str, str]]) -> dict[tuple[str, str], tuple[str, float]]:
    """For each (host, path): its template and blocked share."""
    def verdict(host, path):
        fits = [(len(h + p), v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return max(fits)[1] if fits else None

    def shape(path):
        return "/".join(".".join("*" if re.search("[0-9]", x) else x for x in s.split(".")) for s in path.rstrip("/").split("/"))

    children = defaultdict(Counter)
    for host, path in urls:
        parts = shape(path).split("/")
        for i, part in enumerate(parts):
            children[host, *parts[:i]][part] += 1
    wild = {node for node, c in children.items() if len(c) >= url_filter.MANY_CHILDREN and sum(c.values()) < url_filter.RARE_CHILD * len(c)}
    template = {}
    for host, path in urls:
        parts = shape(path).split("/")
        template[host, path] = "/".join("*" if (host, *parts[:i]) in wild else p for i, p in enumerate(parts))
    own, forms, anywhere = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    branch = lambda t: t.lstrip("/").split("/")[0]
    for host, path in urls:
        t, v = template[host, path], verdict(host, path)
        for counts in (own[host, t], anywhere[t]):
            counts["labelled"] += v is not None
            counts["blocked"] += v == "block"
        forms[host, branch(t)][re.sub(r"[^/.*]+", "w", re.sub(r"^/?[^/]*", "", t, count=1))] += 1
    alike = {}
    for (host, b), c in forms.items():
        usual = sum((x for (h, _), x in forms.items() if h == host), Counter())
        n, total, free = sum(c.values()), sum(usual.values()), len(usual) - 1
        surprise = sum((c[f] - n * usual[f] / total) ** 2 / (n * usual[f] / total) for f in usual)
        alike[host, b] = surprise <= free + url_filter.APART * math.sqrt(2 * free) + 1e-6
    out, prior = {}, url_filter.PRIOR
    for host, path in urls:
        t = template[host, path]
        same = lambda u: alike[host, branch(u)] if alike[host, branch(t)] else branch(u) == branch(t)
        pooled = sum((c for (h, u), c in own.items() if h == host and same(u)), Counter())
        share = (anywhere[t]["blocked"] + prior / 2) / (anywhere[t]["labelled"] + prior)
        for c in (pooled, own[host, t]):
            share = (c["blocked"] + prior * share) / (c["labelled"] + prior)
        out[host, path] = t, share
    return out


def judged(spark, urls):
    rows = url_filter.judge(spark.createDataFrame([(f"http://{h}{p}",) for h, p in urls], "url string")).collect()
    return {(r["host"], r["path"]): r for r in rows}


def test_templates_match_a_plain_version(spark):
    rng = random.Random(4)
    hosts = ["a.example.org", "example.com", "b.example.com", "c.net", "d.info"]
    paths = ["/fr/{n}", "/de/{n}", "/de/{n}.html", "/en/{n}/", "/news/{w}/{n}.html", "/{w}", "", "/", "/x.y.{n}z/{w}"]
    urls = [(rng.choice(hosts), rng.choice(paths).format(n=rng.randint(1, 99), w="".join(rng.choice("abcdef") for _ in range(4)))) for _ in range(500)]
    got = judged(spark, urls)
    for key, (template, share) in plain(urls).items():
        assert got[key]["template"] == template and abs(got[key]["blocked_share"] - share) < 1e-9, key


def test_unlabelled_branches_follow_their_own_host(spark):
    """The German pages of a host whose labelled pages are all allowed stay, though those of other hosts are blocked."""
    urls = [("a.example.org", f"/{lang}/{i}") for lang in ("fr", "de") for i in range(6)] + [(f"h{i}.example.com", "/de/1") for i in range(50)]
    got = judged(spark, [*urls, ("new.info", "/de/1")])
    assert {got["a.example.org", f"/de/{i}"]["verdict"] for i in range(6)} == {"allow"}
    assert got["new.info", "/de/1"]["verdict"] == "block"


def test_very_long_urls(spark):
    start = time.monotonic()
    long = ["/" + "a" * 1_000_000, "/" + "a/" * 500_000, "/" + "a" * 500_000 + "1", "/" + "a." * 500_000, "/1" * 500_000]
    got = judged(spark, [("x.info", p) for p in long])
    assert {r["verdict"] for r in got.values()} == {"allow"} and len(got) == len(long)
    assert time.monotonic() - start < 60

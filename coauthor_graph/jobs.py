"""Runnable jobs: each reads the workload's tables from a folder and returns a DataFrame.

Every job takes ``(spark, root)`` where ``root`` holds the Parquet tables
``papers``, ``feed_pages``, ``saved_authors``, ``saved_collabs``,
``deliveries`` and ``distance_requests``. Jobs with parameters accept them as keywords; when a
parameter is left out it is chosen from the data by a fixed rule (for
example "the author on most edge rows"), so a job means the same thing on
any table. Jobs that write (graph builds, streams) write under a fresh
folder in the session's shared checkpoint folder. Lookups and searches read
``saved_authors`` and ``saved_collabs``, or with ``suffix`` the graph that was
saved under ``root`` by that name, such as ``all-total2000``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coauthor_graph.functions.text import paper_id as paper_id_col
from coauthor_graph.operators import build, lookup, people, search, stats, validate, versions
from coauthor_graph.plans import closeness, harvest, query_text, refresh, traverse
from coauthor_graph.session import ensure_checkpoint_dir, scratch_path
from coauthor_graph.sources import feeds, storage, tables
from coauthor_graph.streaming import jobs as streams

# Example search parameters, as in the service's own tutorial.
TITLE_WORD = "graph"
TITLE_PHRASE = "graph cuts"
ANY_FIELD_WORD = "lstm"
CATEGORY = "stat.TH"


# --- parameter rules ---------------------------------------------------------------------

def hub_id(collabs: DataFrame) -> int:
    """The id on most edge rows (either end; ties: smallest id)."""
    row = (
        stats.incidence(collabs).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("id")).first()
    )
    return int(row["id"])


def heaviest_pair(collabs: DataFrame) -> tuple[int, int]:
    """The pair of different ids joined by most edge rows (ties: smallest pair)."""
    row = stats.pair_paper_counts(collabs).orderBy(F.desc("edge_rows"), "u", "v").first()
    return int(row["u"]), int(row["v"])


def first_author_id(authors: DataFrame) -> int:
    return int(authors.agg(F.min("id")).first()[0])


def top_names(papers: DataFrame, k: int) -> list[str]:
    return [r["name"] for r in stats.top_authors(papers, k).orderBy("rank").collect()]


def two_hops_apart(authors: DataFrame, collabs: DataFrame) -> tuple[str | None, str | None]:
    """Names of the author on most edge rows and of the first author, by id, who is two hops away.

    Without an author at two hops, the second name is None.
    """
    links = stats.incidence(collabs).where("id <> other").select("id", "other")
    hub = (links.groupBy("id").agg(F.count(F.lit(1)).alias("n")).join(authors, "id")
           .orderBy(F.desc("n"), "id").first())
    if hub is None:
        return None, None
    near = links.where(F.col("id") == hub["id"]).select(F.col("other").alias("id")).distinct()
    far = (links.join(near, "id").select(F.col("other").alias("id")).where(F.col("id") != hub["id"])
           .join(near, "id", "left_anti").join(authors, "id").orderBy("id").first())
    return hub["name"], None if far is None else far["name"]


def _saved(spark: SparkSession, root: str, suffix: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Authors, edges, and the edges in the order of ``dest``, if there is such a copy."""
    if suffix is None:
        return tables.saved_authors(spark, root), tables.saved_collabs(spark, root), None
    return *storage.graph_read(spark, root, suffix), storage.read_by_dest(spark, root, suffix)


def _graph(spark: SparkSession, root: str, suffix: str | None = None) -> traverse.Graph:
    if suffix is not None:
        return traverse.open_graph(spark, root, suffix)
    return traverse.prepare_graph(tables.saved_authors(spark, root), tables.saved_collabs(spark, root))


# --- papers: ids, bylines, dictionaries, edges --------------------------------------------

def paper_ids(spark: SparkSession, root: str) -> DataFrame:
    p = tables.papers(spark, root)
    return p.select("seq", "entry_id", paper_id_col("entry_id").alias("paper_id"))


def authorships(spark: SparkSession, root: str) -> DataFrame:
    return build.authorships(tables.papers(spark, root))


def author_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return build.author_dictionary(tables.papers(spark, root))


def author_dictionary_normalized(spark: SparkSession, root: str) -> DataFrame:
    return stats.author_dictionary_normalized(tables.papers(spark, root))


def encode_authors(spark: SparkSession, root: str) -> DataFrame:
    return build.encode_authors(tables.papers(spark, root), tables.saved_authors(spark, root))


def collab_edges(spark: SparkSession, root: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return build.collab_edges(tables.papers(spark, root))


def graph_build(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    ensure_checkpoint_dir(spark)
    out_root = out_root or scratch_path(spark, "graph-build")
    return harvest.graph_build(tables.papers(spark, root), out_root)


def extend_authors(spark: SparkSession, root: str) -> DataFrame:
    return build.extend_authors(tables.saved_authors(spark, root), tables.papers(spark, root))


def append_collabs(spark: SparkSession, root: str) -> DataFrame:
    return build.append_collabs(tables.saved_collabs(spark, root), tables.saved_authors(spark, root),
                                tables.papers(spark, root))


def adjacency(spark: SparkSession, root: str) -> DataFrame:
    return build.adjacency(tables.saved_collabs(spark, root))


def category_graph_build(spark: SparkSession, root: str, request: int = -1,
                         out_root: str | None = None) -> DataFrame:
    ensure_checkpoint_dir(spark)
    out_root = out_root or scratch_path(spark, "category-graph")
    built = harvest.category_graph_build(tables.papers(spark, root), out_root, request)
    return built.authors.select("id", "name")


# --- feed pages --------------------------------------------------------------------------

def feed_entries(spark: SparkSession, root: str) -> DataFrame:
    return feeds.feed_entries(tables.feed_pages(spark, root))


def feed_summary(spark: SparkSession, root: str) -> DataFrame:
    return feeds.feed_summary(tables.feed_pages(spark, root))


def feed_quarantine(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Writes the quarantined pages, bodies included, to their own table and returns the report."""
    ensure_checkpoint_dir(spark)
    out_root = out_root or scratch_path(spark, "feed-quarantine")
    quarantined = feeds.feed_quarantine(tables.feed_pages(spark, root), with_body=True)
    quarantined.write.mode("overwrite").parquet(out_root)
    return spark.read.parquet(out_root).drop("body")


def harvest_progress(spark: SparkSession, root: str, request: int = -1) -> DataFrame:
    return harvest.harvest_progress(tables.feed_pages(spark, root), request)


def harvest_requests(spark: SparkSession, root: str, request: int = -1, batch: int = 1000) -> DataFrame:
    return harvest.harvest_requests(tables.feed_pages(spark, root), request, batch)


def harvest_build_graph(spark: SparkSession, root: str, search_query: str = "all", request: int = -1,
                        out_root: str | None = None) -> DataFrame:
    ensure_checkpoint_dir(spark)
    out_root = out_root or scratch_path(spark, "harvest-graph")
    built = harvest.harvest_build_graph(tables.feed_pages(spark, root), out_root, search_query, request)
    return built.collabs


def harvest_limit(spark: SparkSession, root: str, request: int = -1) -> DataFrame:
    hits = search.harvest_limit(tables.papers(spark, root), search.SIX_CATEGORIES, request)
    return hits.select("seq", "entry_id", "title", "authors", "categories")


def _page_stream(spark: SparkSession, root: str) -> DataFrame:
    schema = tables.feed_pages(spark, root).schema
    return streams.file_stream(spark, tables.table_path(root, "feed_pages"), schema).select(
        *[F.col(f.name) for f in schema.fields])


def feed_entries_stream(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    ensure_checkpoint_dir(spark)
    out_root = out_root or scratch_path(spark, "feed-stream")
    entries_root, _ = streams.feed_entries_stream(_page_stream(spark, root), out_root,
                                                  os.path.join(out_root, "_checkpoint"))
    return streams.read_batches(spark, entries_root, streams.ENTRY_SCHEMA)


def incremental_ingest(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    ensure_checkpoint_dir(spark)
    out_root = out_root or scratch_path(spark, "ingest-stream")
    authors, _ = streams.incremental_ingest(
        _page_stream(spark, root), tables.saved_authors(spark, root), tables.saved_collabs(spark, root),
        out_root, os.path.join(out_root, "_checkpoint"))
    return authors


def harvest_progress_stream(spark: SparkSession, root: str, request: int = -1,
                            out_root: str | None = None) -> DataFrame:
    ensure_checkpoint_dir(spark)
    out_root = out_root or scratch_path(spark, "progress-stream")
    streams.harvest_progress_stream(_page_stream(spark, root), out_root, os.path.join(out_root, "_checkpoint"), request)
    return streams.read_progress(spark, out_root, request)


# --- saved graph: storage, lookups, statistics -------------------------------------------

def graph_write(spark: SparkSession, root: str, label: str = "all", n: int | None = None,
                out_root: str | None = None) -> DataFrame:
    ensure_checkpoint_dir(spark)
    out_root = out_root or scratch_path(spark, "graph-write")
    return storage.graph_write(tables.saved_authors(spark, root), tables.saved_collabs(spark, root),
                               out_root, label, n)


def graph_read(spark: SparkSession, root: str, suffix: str | None = None) -> DataFrame:
    """The edges of a saved graph, in the standard schema."""
    if suffix is not None:
        return storage.graph_read(spark, root, suffix)[1]
    _, edges = storage.read_graph_files(spark, tables.table_path(root, "saved_authors"),
                                        tables.table_path(root, "saved_collabs"))
    return edges


def graph_counts(spark: SparkSession, root: str) -> DataFrame:
    return stats.graph_counts(tables.saved_authors(spark, root), tables.saved_collabs(spark, root))


def graph_validate(spark: SparkSession, root: str) -> DataFrame:
    return validate.graph_validate(tables.saved_authors(spark, root), tables.saved_collabs(spark, root))


def graph_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return validate.graph_reconcile(tables.saved_authors(spark, root), tables.saved_collabs(spark, root), tables.deliveries(spark, root))


def author_by_name(spark: SparkSession, root: str, name: str | None = None, suffix: str | None = None) -> DataFrame:
    authors = _saved(spark, root, suffix)[0]
    if name is None:
        name = authors.orderBy("id").first()["name"]
    return lookup.author_by_name(authors, name)


def author_by_id(spark: SparkSession, root: str, author_id: int | None = None) -> DataFrame:
    authors = tables.saved_authors(spark, root)
    return lookup.author_by_id(authors, first_author_id(authors) if author_id is None else author_id)


def authors_below_id(spark: SparkSession, root: str, bound: int = 10) -> DataFrame:
    return lookup.authors_below_id(tables.saved_authors(spark, root), bound)


def blank_authors(spark: SparkSession, root: str) -> DataFrame:
    return lookup.blank_authors(tables.saved_authors(spark, root))


def out_neighbors(spark: SparkSession, root: str, author_id: int | None = None) -> DataFrame:
    c = tables.saved_collabs(spark, root)
    return lookup.out_neighbors(c, hub_id(c) if author_id is None else author_id)


def in_neighbors(spark: SparkSession, root: str, author_id: int | None = None, suffix: str | None = None) -> DataFrame:
    _, c, by_dest = _saved(spark, root, suffix)
    return lookup.in_neighbors(c if by_dest is None else by_dest, hub_id(c) if author_id is None else author_id)


def incident_collabs(spark: SparkSession, root: str, author_id: int | None = None, suffix: str | None = None) -> DataFrame:
    _, c, by_dest = _saved(spark, root, suffix)
    return lookup.incident_collabs(c, hub_id(c) if author_id is None else author_id, by_dest)


def joint_papers(spark: SparkSession, root: str, a: int | None = None, b: int | None = None) -> DataFrame:
    c = tables.saved_collabs(spark, root)
    if a is None or b is None:
        a, b = heaviest_pair(c)
    return lookup.joint_papers(c, a, b)


def named_collabs(spark: SparkSession, root: str) -> DataFrame:
    return lookup.named_collabs(tables.saved_collabs(spark, root), tables.saved_authors(spark, root))


def coauthors(spark: SparkSession, root: str, author_id: int | None = None, suffix: str | None = None) -> DataFrame:
    _, c, by_dest = _saved(spark, root, suffix)
    return lookup.coauthors(c, hub_id(c) if author_id is None else author_id, by_dest)


def author_degrees(spark: SparkSession, root: str) -> DataFrame:
    return stats.author_degrees(tables.saved_authors(spark, root), tables.saved_collabs(spark, root))


def pair_paper_counts(spark: SparkSession, root: str) -> DataFrame:
    return stats.pair_paper_counts(tables.saved_collabs(spark, root))


def top_authors(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return stats.top_authors(tables.papers(spark, root), k)


def approx_author_count(spark: SparkSession, root: str) -> DataFrame:
    return stats.approx_author_count(tables.papers(spark, root))


def approx_coauthor_pairs(spark: SparkSession, root: str) -> DataFrame:
    return stats.approx_coauthor_pairs(tables.papers(spark, root))


def category_gain(spark: SparkSession, root: str) -> DataFrame:
    return stats.category_gain(tables.papers(spark, root))


def papers_validate(spark: SparkSession, root: str) -> DataFrame:
    return validate.papers_validate(tables.papers(spark, root))


def name_variants(spark: SparkSession, root: str) -> DataFrame:
    return stats.name_variants(tables.papers(spark, root))


# --- search --------------------------------------------------------------------------------

def search_six_categories(spark: SparkSession, root: str) -> DataFrame:
    p = tables.papers(spark, root)
    return p.where(search.in_any_category(search.SIX_CATEGORIES)).select("seq", "entry_id", "primary_category")


def search_count(spark: SparkSession, root: str, term: str = TITLE_WORD,
                 category: str | None = CATEGORY) -> DataFrame:
    pred = search.title_has(term)
    if category is not None:
        pred = pred & search.in_category(category)
    return search.search_count(tables.papers(spark, root), pred)


def search_page(spark: SparkSession, root: str, term: str | None = TITLE_WORD, start: int = 0,
                max_results: int = 10) -> DataFrame:
    pred = None if term is None else search.title_has(term)
    page = search.search_page(tables.papers(spark, root), pred, start, max_results)
    return page.select("rank", "seq", "entry_id", "title")


def search_listing(spark: SparkSession, root: str, term: str = TITLE_WORD, category: str = CATEGORY,
                   start: int = 0, max_results: int = 2) -> DataFrame:
    pred = search.title_has(term) & search.in_category(category)
    return search.search_listing(tables.papers(spark, root), pred, start, max_results)


def search_query_text(spark: SparkSession, root: str) -> DataFrame:
    return query_text.search_query_text(tables.papers(spark, root), tables.feed_pages(spark, root))


def search_string_papers(spark: SparkSession, root: str) -> DataFrame:
    return query_text.search_string_papers(tables.papers(spark, root), tables.feed_pages(spark, root))


def paper_listing(spark: SparkSession, root: str) -> DataFrame:
    return search.paper_listing(tables.papers(spark, root))


def search_title_word(spark: SparkSession, root: str, term: str = TITLE_WORD) -> DataFrame:
    return tables.papers(spark, root).where(search.title_has(term)).select("seq", "entry_id", "title")


def search_author(spark: SparkSession, root: str, term: str | None = None) -> DataFrame:
    """Default term: the family name (last word) of the most prolific author."""
    p = tables.papers(spark, root)
    if term is None:
        term = top_names(p, 1)[0].split()[-1]
    return p.where(search.author_has(term)).select("seq", "entry_id", "authors")


def search_category(spark: SparkSession, root: str, category: str = CATEGORY) -> DataFrame:
    return tables.papers(spark, root).where(search.in_category(category)).select("seq", "entry_id", "categories")


def search_all_fields(spark: SparkSession, root: str, term: str = ANY_FIELD_WORD) -> DataFrame:
    return tables.papers(spark, root).where(search.any_field_has(term)).select("seq", "entry_id", "title")


def search_title_phrase(spark: SparkSession, root: str, phrase: str = TITLE_PHRASE) -> DataFrame:
    return tables.papers(spark, root).where(search.title_has(phrase)).select("seq", "entry_id", "title")


def search_author_phrase(spark: SparkSession, root: str, phrase: str | None = None) -> DataFrame:
    """Default phrase: the full name of the most prolific author."""
    p = tables.papers(spark, root)
    if phrase is None:
        phrase = top_names(p, 1)[0]
    return p.where(search.author_has(phrase)).select("seq", "entry_id", "authors")


def search_and(spark: SparkSession, root: str, term: str = TITLE_WORD, category: str = CATEGORY) -> DataFrame:
    p = tables.papers(spark, root)
    return p.where(search.title_has(term) & search.in_category(category)).select(
        "seq", "entry_id", "title", "categories")


def search_andnot(spark: SparkSession, root: str, term: str = TITLE_WORD, category: str = CATEGORY) -> DataFrame:
    p = tables.papers(spark, root)
    return p.where(search.title_has(term) & ~search.in_category(category)).select(
        "seq", "entry_id", "title", "categories")


def search_or(spark: SparkSession, root: str, a: str | None = None, b: str | None = None) -> DataFrame:
    """Default authors: the two most prolific names."""
    p = tables.papers(spark, root)
    if a is None or b is None:
        names = top_names(p, 2)
        a, b = names[0], names[-1]
    return p.where(search.author_has(a) | search.author_has(b)).select("seq", "entry_id", "authors")


# --- traversal -----------------------------------------------------------------------------

def bfs_tree(spark: SparkSession, root: str, sources: list[int] | None = None,
             depth_max: int = traverse.DEFAULT_DEPTH) -> DataFrame:
    """Default sources: the resolved first authors of all distance requests."""
    graph = _graph(spark, root)
    if sources is None:
        names = build.smallest_ids(graph.authors)
        req = tables.distance_requests(spark, root).select(F.col("author1").alias("name"))
        src = req.join(names, "name").select(F.col("id").alias("source")).distinct()
        return traverse.bfs_tree(graph, src, depth_max)
    return traverse.bfs_tree(graph, sources, depth_max)


def _pair(spark, root, author1, author2, depth_max, suffix=None):
    if author1 is None:
        author1, author2 = two_hops_apart(*_saved(spark, root, suffix)[:2])
    return author1, author2, traverse.DEFAULT_DEPTH if depth_max is None else depth_max


def collab_distance(spark: SparkSession, root: str, author1: str | None = None, author2: str | None = None,
                    depth_max: int | None = None, suffix: str | None = None) -> DataFrame:
    """Default pair: the author on most edge rows and the first author two hops away."""
    a1, a2, d = _pair(spark, root, author1, author2, depth_max, suffix)
    return traverse.collab_distance(_graph(spark, root, suffix), a1, a2, d)


def collab_distance_ids(spark: SparkSession, root: str, id1: int | None = None, id2: int | None = None,
                        depth_max: int | None = None) -> DataFrame:
    """Default pair: the author on most edge rows and the first author two hops away."""
    graph = _graph(spark, root)
    if id1 is None or id2 is None:
        a1, a2, d = _pair(spark, root, None, None, depth_max)
        id1, id2 = traverse._resolve_one(graph, a1), traverse._resolve_one(graph, a2)
        depth_max = d
    return traverse.collab_distance_ids(graph, id1, id2, traverse.DEFAULT_DEPTH if depth_max is None else depth_max)


def collab_path(spark: SparkSession, root: str, author1: str | None = None, author2: str | None = None,
                depth_max: int | None = None, suffix: str | None = None) -> DataFrame:
    a1, a2, d = _pair(spark, root, author1, author2, depth_max, suffix)
    return traverse.collab_path(_graph(spark, root, suffix), a1, a2, d)


def path_evidence(spark: SparkSession, root: str, author1: str | None = None, author2: str | None = None,
                  depth_max: int | None = None, suffix: str | None = None) -> DataFrame:
    a1, a2, d = _pair(spark, root, author1, author2, depth_max, suffix)
    return traverse.path_evidence(_graph(spark, root, suffix), a1, a2, d)


def distance_report(spark: SparkSession, root: str, author1: str | None = None, author2: str | None = None,
                    depth_max: int | None = None, suffix: str | None = None) -> DataFrame:
    a1, a2, d = _pair(spark, root, author1, author2, depth_max, suffix)
    return traverse.distance_report(_graph(spark, root, suffix), a1, a2, d)


def batch_distance(spark: SparkSession, root: str, suffix: str | None = None) -> DataFrame:
    return traverse.batch_distance(_graph(spark, root, suffix), tables.distance_requests(spark, root))


def distance_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many distance requests have each status and distance."""
    return batch_distance(spark, root).groupBy("status", "distance").agg(F.count(F.lit(1)).alias("requests"))


def harvest_distances(spark: SparkSession, root: str, search_query: str = search.SIX_CATEGORY_QUERY,
                      out_root: str | None = None) -> DataFrame:
    ensure_checkpoint_dir(spark)
    out_root = out_root or scratch_path(spark, "harvest-distances")
    return harvest.harvest_distances(tables.feed_pages(spark, root), tables.distance_requests(spark, root), out_root, search_query)


def unknown_name_matches(spark: SparkSession, root: str) -> DataFrame:
    return lookup.unknown_name_matches(tables.distance_requests(spark, root), tables.saved_authors(spark, root))


def paper_versions(spark: SparkSession, root: str) -> DataFrame:
    return versions.paper_versions(tables.deliveries(spark, root))


def author_first_papers(spark: SparkSession, root: str) -> DataFrame:
    return versions.author_first_papers(tables.saved_authors(spark, root), tables.deliveries(spark, root))


def graph_refresh(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Writes the refreshed dictionary and edge table, and returns the edges."""
    ensure_checkpoint_dir(spark)
    out_root = out_root or scratch_path(spark, "graph-refresh")
    authors, collabs = versions.refreshed_graph(
        tables.saved_authors(spark, root), tables.saved_collabs(spark, root), tables.deliveries(spark, root))
    authors_path, collabs_path = storage.graph_paths(out_root, "refreshed")
    storage.write_table(authors, authors_path, "id")
    storage.write_table(collabs, collabs_path, "src")
    return spark.read.parquet(collabs_path)


def merge_spellings(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Writes the merged dictionary, the edges and what became of the saved ids; returns the edges."""
    ensure_checkpoint_dir(spark)
    out_root = out_root or scratch_path(spark, "merge-spellings")
    merged = people.merge_spellings(tables.saved_authors(spark, root), tables.saved_collabs(spark, root), tables.papers(spark, root))
    authors_path, collabs_path = storage.graph_paths(out_root, "merged")
    storage.write_table(merged.authors, authors_path, "id")
    storage.write_table(merged.merged_ids, os.path.join(out_root, "merged-ids.parquet"), "id")
    storage.write_table(merged.collabs, collabs_path, "src")
    return spark.read.parquet(collabs_path)


def refreshed_distances(spark: SparkSession, root: str) -> DataFrame:
    return refresh.refreshed_distances(tables.saved_authors(spark, root), tables.saved_collabs(spark, root),
                                       tables.deliveries(spark, root), tables.distance_requests(spark, root))


def dedup_papers(spark: SparkSession, root: str) -> DataFrame:
    return build.dedup_papers(tables.papers(spark, root))


def batch_distance_stream(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    ensure_checkpoint_dir(spark)
    out_root = out_root or scratch_path(spark, "distance-stream")
    schema = tables.distance_requests(spark, root).schema
    requests = streams.file_stream(spark, tables.table_path(root, "distance_requests"), schema)
    answers = streams.batch_distance_stream(requests, _graph(spark, root), os.path.join(out_root, "answers"),
                                            os.path.join(out_root, "_checkpoint"))
    return streams.read_batches(spark, answers, streams.ANSWER_SCHEMA)


def level_sizes(spark: SparkSession, root: str, source: int | None = None) -> DataFrame:
    """Default source: the smallest saved author id."""
    graph = _graph(spark, root)
    return traverse.level_sizes(graph, first_author_id(graph.authors) if source is None else source)


def collab_components(spark: SparkSession, root: str) -> DataFrame:
    return traverse.collab_components(_graph(spark, root))


def approx_mean_distance(spark: SparkSession, root: str) -> DataFrame:
    return traverse.approx_mean_distance(_graph(spark, root))


def author_closeness(spark: SparkSession, root: str) -> DataFrame:
    return closeness.author_closeness(_graph(spark, root))

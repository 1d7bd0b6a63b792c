"""Building the author dictionary and the co-authorship edge list.

An author is an exact, case-sensitive name string. Ids are dense, start at
0 (or after the largest saved id) and follow each name's first appearance by
(``seq``, byline position), so they are reproducible under any partitioning.
A byline of k names gives k(k-1)/2 edges, with ``src`` the name listed
earlier; edges are a bag, and a name repeated in a byline gives a self-loop.

Shuffles: one on ``name`` to find first appearances (map-side partial
aggregation absorbs prolific names), one on ``name`` and a salt to encode
byline elements (a prolific name is spread over several tasks, see
:func:`encode_names`), and one on ``seq`` to put each byline back together.
Pairs are then generated inside each task, so the k(k-1)/2 blow-up of a
large byline never crosses the network before it is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coauthor_graph.functions.text import paper_id
from coauthor_graph.operators.numbering import DEFAULT_BLOCK, number_rows

# Names that occur more often than this many times are hot keys: their rows
# are spread over several salt values when joined to the dictionary, so no
# single task receives all of them.
ROWS_PER_SALT = 1 << 20


def authorships(papers: DataFrame) -> DataFrame:
    """One row per byline element: ``seq, paper_id, pos, name`` (exact name)."""
    return papers.select(
        "seq",
        paper_id("entry_id").alias("paper_id"),
        F.posexplode("authors").alias("pos", "name"),
    )


def first_appearances(elements: DataFrame) -> DataFrame:
    """Per distinct name: where it first appears and how often it occurs.

    Both aggregates are partial, so a name in millions of bylines costs one
    row per map task in the shuffle.
    """
    return (
        elements.groupBy("name")
        .agg(F.min(F.struct("seq", "pos")).alias("_first"), F.count(F.lit(1)).alias("occurrences"))
        .select("name", F.col("_first.seq").alias("first_seq"), F.col("_first.pos").alias("first_pos"), "occurrences")
    )


def number_names(first: DataFrame, start=0, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Dense ids in first-appearance order: ``id, name, occurrences``."""
    return number_rows(first, ["first_seq", "first_pos"], "id", start=start, block=block).select(
        "id", "name", "occurrences"
    )


def author_dictionary(papers: DataFrame, start=0, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Every distinct exact name with a dense first-seen id: ``id, name``."""
    return number_names(first_appearances(authorships(papers)), start, block).select("id", "name")


def dedup_papers(papers: DataFrame) -> DataFrame:
    """The earliest delivery of each entry URL, and every row without a URL; all columns."""
    known = papers.where(F.col("entry_id").isNotNull())
    first = known.groupBy("entry_id").agg(F.min("seq").alias("seq"))
    kept = known.join(first, ["entry_id", "seq"], "left_semi").dropDuplicates(["entry_id", "seq"]).select(papers.columns)
    return kept.unionByName(papers.where(F.col("entry_id").isNull()))


def name_counts(elements: DataFrame) -> DataFrame:
    """Occurrences per name of a table of byline elements."""
    return elements.groupBy("name").agg(F.count(F.lit(1)).alias("occurrences"))


def hot_names(counts: DataFrame, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Names with more than ``rows_per_salt`` rows, with their salt count: one for each so many rows at most."""
    return counts.where(F.col("occurrences") > rows_per_salt).select(
        "name", F.ceil(F.col("occurrences") / F.lit(rows_per_salt)).cast("int").alias("_salts"))


def encode_names(elements: DataFrame, dictionary: DataFrame, counts: DataFrame | None = None,
                 rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Inner equi-join of byline elements to dictionary ids on the exact name.

    A name can hold a large share of all rows. Each hot name gets a salt
    count; its elements pick a salt from a hash of their own columns (so a
    recomputed task picks the same one) and its dictionary rows are copied
    once per salt. The shuffle join on (name, salt) then spreads a hot name
    over that many tasks. The hot table has at most one row for every
    ``rows_per_salt`` elements, so it can be broadcast. An element
    without a match is dropped; one matching several dictionary rows gives
    one row per id.
    """
    if counts is None:
        counts = name_counts(elements)
    hot = F.broadcast(hot_names(counts, rows_per_salt))
    salt = F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(*[F.col(c) for c in elements.columns]), F.col("_salts"))
    )
    tagged = elements.join(hot, "name", "left").withColumn("_salt", salt.cast("int")).drop("_salts")
    copies = F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)
    salted_dict = dictionary.join(hot, "name", "left").withColumn("_salt", F.explode(copies)).drop("_salts")
    return tagged.join(salted_dict, ["name", "_salt"], "inner").drop("_salt")


def encode_authors(papers: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Byline elements with their dictionary id: ``seq, pos, name, id``."""
    elements = authorships(papers).select("seq", "pos", "name")
    return encode_names(elements, dictionary.select("id", "name")).select("seq", "pos", "name", "id")


def bylines_as_ids(papers: DataFrame, dictionary: DataFrame, counts: DataFrame | None = None,
                   rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Per paper row: ``seq, paper_id, title, ids`` with ids in byline order."""
    elements = authorships(papers).select("seq", "pos", "name")
    encoded = encode_names(elements, dictionary.select("id", "name"), counts, rows_per_salt)
    regrouped = encoded.groupBy("seq").agg(
        F.array_sort(F.collect_list(F.struct("pos", "id"))).alias("_ids")
    ).select("seq", F.transform("_ids", lambda x: x["id"]).alias("ids"))
    heads = papers.select("seq", paper_id("entry_id").alias("paper_id"), "title")
    return heads.join(regrouped, "seq", "inner")


def pairs_from_ids(bylines: DataFrame) -> DataFrame:
    """One row per pair of byline positions i < j: ``seq, src_pos, dest_pos, src, dest, ...``.

    Two explodes, the second over the tail after position i, so each task
    streams its pairs without building a k(k-1)/2 array per paper.
    """
    first = bylines.select("seq", "paper_id", "title", "ids",
                           F.posexplode("ids").alias("src_pos", "src"))
    tail = F.slice(F.col("ids"), F.col("src_pos") + 2, F.size("ids"))
    second = first.where(F.col("src_pos") < F.size("ids") - 1).select(
        "seq", "paper_id", "title", "src_pos", "src", F.posexplode(tail).alias("_k", "dest")
    )
    return second.select(
        "seq",
        F.col("src_pos").cast("int"),
        (F.col("src_pos") + F.col("_k") + 1).cast("int").alias("dest_pos"),
        F.col("src").cast("bigint"),
        F.col("dest").cast("bigint"),
        "paper_id",
        "title",
    )


def build_dictionary(papers: DataFrame, start=0, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Dictionary with occurrence counts, checkpointed so later joins read it once."""
    return number_names(first_appearances(authorships(papers)), start, block).checkpoint()


def collab_edges(papers: DataFrame, dictionary: DataFrame | None = None,
                 block: int = DEFAULT_BLOCK, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """The full edge list with positions: ``seq, src_pos, dest_pos, src, dest, paper_id, title``.

    Without a dictionary, the dictionary of all ``papers`` is built and
    checkpointed first; its occurrence counts then decide the hot names.
    """
    counts = None
    if dictionary is None:
        dictionary = build_dictionary(papers, 0, block)
        counts = dictionary.select("name", "occurrences")
    return pairs_from_ids(bylines_as_ids(papers, dictionary, counts, rows_per_salt))


def edge_list(edges: DataFrame) -> DataFrame:
    """The stored edge schema: ``src, dest, paper_id, title``."""
    return edges.select("src", "dest", "paper_id", "title")


def max_id(authors: DataFrame) -> int:
    """The largest id of a dictionary, -1 when it is empty (one scalar to the driver)."""
    value = authors.agg(F.max("id")).first()[0]
    return -1 if value is None else int(value)


def smallest_ids(authors: DataFrame) -> DataFrame:
    """Exact name to the smallest id carrying it: ``name, id``."""
    return authors.groupBy("name").agg(F.min("id").alias("id"))


def extend_authors(saved: DataFrame, papers: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Saved dictionary plus the unseen names of ``papers``, numbered after the largest id."""
    start = max_id(saved) + 1
    first = first_appearances(authorships(papers)).join(saved.select("name"), "name", "left_anti")
    new = number_names(first, start, block).select("id", "name")
    return saved.select("id", "name").unionByName(new)


def append_collabs(saved_collabs: DataFrame, saved_authors: DataFrame, papers: DataFrame,
                   block: int = DEFAULT_BLOCK) -> DataFrame:
    """Saved edges as they are, plus the edges of ``papers`` under the extended dictionary."""
    extended = extend_authors(saved_authors, papers, block)
    new_edges = edge_list(pairs_from_ids(bylines_as_ids(papers, smallest_ids(extended))))
    return edge_list(saved_collabs).unionByName(new_edges)


def adjacency(collabs: DataFrame) -> DataFrame:
    """Undirected co-author relation: distinct ``(u, v)`` both ways, no self-loops.

    Ids missing from the dictionary are kept; titles never enter this table.
    """
    links = collabs.where(F.col("src") != F.col("dest")).select(
        F.explode(F.array(F.struct(F.col("src").alias("u"), F.col("dest").alias("v")),
                          F.struct(F.col("dest").alias("u"), F.col("src").alias("v")))).alias("e")
    )
    return links.select("e.u", "e.v").distinct()


def vertices(authors: DataFrame, collabs: DataFrame) -> DataFrame:
    """Every id of the graph: dictionary ids and every edge end, once each."""
    ends = collabs.select(F.explode(F.array("src", "dest")).alias("id"))
    return authors.select("id").unionByName(ends).distinct()


# --- reference SQL (DuckDB, over the input tables as views) ---------------------------------

# Paper id from the entry URL: the text after the last '/abs/', or all of it.
PAPER_ID_SQL_EXPR = (
    "case when entry_id is null then null when strpos(entry_id, '/abs/') = 0 then entry_id "
    "else split_part(entry_id, '/abs/', -1) end"
)

# Byline elements with 0-based positions.
ELEMENTS_SQL_CTE = (
    "elements as (select seq, " + PAPER_ID_SQL_EXPR + " as paper_id, "
    "(generate_subscripts(authors, 1) - 1)::int as pos, unnest(authors) as name from papers)"
)

DEDUP_PAPERS_SQL = (
    "select * from papers where entry_id is null union all "
    "select * from papers where (entry_id, seq) in (select (entry_id, min(seq)) from papers where entry_id is not null group by entry_id)"
)

PAPER_IDS_SQL = "select seq, entry_id, " + PAPER_ID_SQL_EXPR + " as paper_id from papers"

AUTHORSHIPS_SQL = "with " + ELEMENTS_SQL_CTE + " select seq, paper_id, pos, name from elements"

# Dense first-seen dictionary of all papers.
DICTIONARY_SQL_CTE = (
    ELEMENTS_SQL_CTE + ", firsts as (select name, min((seq, pos)) as k from elements group by name), "
    "dictionary as (select (row_number() over (order by k) - 1)::bigint as id, name from firsts)"
)

AUTHOR_DICTIONARY_SQL = "with " + DICTIONARY_SQL_CTE + " select id, name from dictionary"

ENCODE_AUTHORS_SQL = (
    "with " + ELEMENTS_SQL_CTE + " select e.seq, e.pos, e.name, a.id from elements e "
    "join saved_authors a on a.name = e.name"
)

COLLAB_EDGES_SQL = (
    "with " + DICTIONARY_SQL_CTE + ", encoded as (select e.seq, e.pos, e.paper_id, d.id from elements e "
    "join dictionary d using (name)) "
    "select a.seq, a.pos as src_pos, b.pos as dest_pos, a.id as src, b.id as dest, a.paper_id, p.title "
    "from encoded a join encoded b on a.seq = b.seq and a.pos < b.pos join papers p on p.seq = a.seq"
)

# Saved dictionary extended by unseen names, numbered after the largest id.
EXTENDED_SQL_CTE = (
    ELEMENTS_SQL_CTE + ", unseen as (select name, min((seq, pos)) as k from elements e "
    "where not exists (select 1 from saved_authors s where s.name = e.name) group by name), "
    "extended as (select id, name from saved_authors union all "
    "select (select max(id) from saved_authors) + row_number() over (order by k), name from unseen)"
)

EXTEND_AUTHORS_SQL = "with " + EXTENDED_SQL_CTE + " select id, name from extended"

APPEND_COLLABS_SQL = (
    "with " + EXTENDED_SQL_CTE + ", encoded as (select e.seq, e.pos, e.paper_id, x.id from elements e "
    "join extended x using (name)) "
    "select src, dest, paper_id, title from saved_collabs union all "
    "select a.id, b.id, a.paper_id, p.title from encoded a join encoded b on a.seq = b.seq and a.pos < b.pos "
    "join papers p on p.seq = a.seq"
)

ADJACENCY_SQL = (
    "select src as u, dest as v from saved_collabs where src <> dest union "
    "select dest as u, src as v from saved_collabs where src <> dest"
)

"""Point lookups over a saved author dictionary and edge list.

These are filters and projections; Catalyst pushes the equality and OR
predicates into the Parquet scan, and graphs written by
:mod:`coauthor_graph.sources.storage` are sorted on ``id`` and ``src`` so
row-group statistics let most of the file be skipped. Lookups by ``dest`` skip as
much where they are given the copy of the edges in that order (``by_dest``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coauthor_graph.functions.text import name_key


def author_by_name(authors: DataFrame, name: str) -> DataFrame:
    """Rows whose name equals ``name`` exactly (case, spaces and Unicode form matter)."""
    return authors.where(F.col("name") == F.lit(name)).select("id", "name")


def author_by_id(authors: DataFrame, author_id: int) -> DataFrame:
    """The row with this id, if any."""
    return authors.where(F.col("id") == F.lit(author_id)).select("id", "name")


def authors_below_id(authors: DataFrame, bound: int = 10) -> DataFrame:
    """The first authors seen: ids below ``bound``."""
    return authors.where(F.col("id") < F.lit(bound)).select("id", "name")


def blank_authors(authors: DataFrame) -> DataFrame:
    """Authors whose name is exactly the empty string."""
    return authors.where(F.col("name") == F.lit("")).select("id", "name")


def out_neighbors(collabs: DataFrame, author_id: int) -> DataFrame:
    """Edge rows with ``src`` = the author: ``dest, paper_id, title``, repeats kept."""
    return collabs.where(F.col("src") == F.lit(author_id)).select("dest", "paper_id", "title")


def in_neighbors(collabs: DataFrame, author_id: int) -> DataFrame:
    """Edge rows with ``dest`` = the author: ``src, paper_id, title``, repeats kept."""
    return collabs.where(F.col("dest") == F.lit(author_id)).select("src", "paper_id", "title")


def incident_collabs(collabs: DataFrame, author_id: int, by_dest: DataFrame | None = None) -> DataFrame:
    """Every edge row touching the author; a self-loop appears once."""
    at_src, at_dest = F.col("src") == F.lit(author_id), F.col("dest") == F.lit(author_id)
    columns = ["src", "dest", "paper_id", "title"]
    if by_dest is None:
        return collabs.where(at_src | at_dest).select(columns)
    return collabs.where(at_src).select(columns).unionAll(by_dest.where(at_dest & ~at_src).select(columns))


def joint_papers(collabs: DataFrame, a: int, b: int) -> DataFrame:
    """Edge rows between two authors in either stored orientation (self-loops when a = b)."""
    la, lb = F.lit(a), F.lit(b)
    cond = ((F.col("src") == la) & (F.col("dest") == lb)) | ((F.col("src") == lb) & (F.col("dest") == la))
    return collabs.where(cond).select("src", "dest", "paper_id", "title")


def coauthors(collabs: DataFrame, author_id: int | None = None, by_dest: DataFrame | None = None) -> DataFrame:
    """Distinct co-authors of one author in both edge directions, excluding the author.

    With no id this is the whole undirected relation as ``u, v``.
    """
    if author_id is None:
        from coauthor_graph.operators.build import adjacency

        return adjacency(collabs)
    other = F.when(F.col("src") == F.lit(author_id), F.col("dest")).otherwise(F.col("src"))
    return incident_collabs(collabs, author_id, by_dest).where("src <> dest").select(other.alias("coauthor")).distinct()


def named_collabs(collabs: DataFrame, authors: DataFrame) -> DataFrame:
    """Every edge row with both authors' names; an unknown id keeps its row with a NULL name.

    Two left equi-joins on aliased copies of the dictionary; Catalyst picks
    broadcast or sort-merge from the sizes it sees at run time.
    """
    a1 = authors.select(F.col("id").alias("src"), F.col("name").alias("author_1"))
    a2 = authors.select(F.col("id").alias("dest"), F.col("name").alias("author_2"))
    return (
        collabs.join(a1, "src", "left")
        .join(a2, "dest", "left")
        .select("src", "author_1", "dest", "author_2", "title", "paper_id")
    )


def unknown_name_matches(requests: DataFrame, authors: DataFrame) -> DataFrame:
    """For each requested name that no author has exactly, the authors spelled alike but for case, spaces and Unicode form.

    Returns ``requested, id, name, requests``; without such an author, one row
    with NULL ``id`` and ``name``. ``requests`` counts the rows that name it.
    """
    named = F.array_distinct(F.array_compact(F.array("author1", "author2")))
    unknown = (requests.select(F.explode(named).alias("requested"))
               .groupBy("requested").agg(F.count(F.lit(1)).alias("requests"))
               .join(authors.select(F.col("name").alias("requested")), "requested", "left_anti"))
    spelled = authors.select("id", "name", name_key("name").alias("key")).where("key <> ''")
    return (unknown.withColumn("key", name_key("requested")).join(spelled, "key", "left")
            .select("requested", "id", "name", "requests"))


# --- reference SQL (DuckDB, over the input tables as views) ---------------------------------

# The id on most edge rows (a self-loop counts once; ties: smallest id).
HUB_ID_SQL = (
    "(select id from (select src as id from saved_collabs union all "
    "select dest from saved_collabs where src <> dest) group by id order by count(*) desc, id limit 1)"
)
# The pair of different ids on most edge rows (ties: smallest pair).
HEAVIEST_PAIR_SQL_CTE = (
    "pair as (select least(src, dest) as a, greatest(src, dest) as b from saved_collabs where src <> dest "
    "group by 1, 2 order by count(*) desc, 1, 2 limit 1)"
)

AUTHOR_BY_NAME_SQL = (
    "select id, name from saved_authors where name = (select name from saved_authors order by id limit 1)"
)
AUTHOR_BY_ID_SQL = "select id, name from saved_authors where id = (select min(id) from saved_authors)"
AUTHORS_BELOW_ID_SQL = "select id, name from saved_authors where id < 10"
BLANK_AUTHORS_SQL = "select id, name from saved_authors where name = ''"
OUT_NEIGHBORS_SQL = "select dest, paper_id, title from saved_collabs where src = " + HUB_ID_SQL
IN_NEIGHBORS_SQL = "select src, paper_id, title from saved_collabs where dest = " + HUB_ID_SQL
INCIDENT_COLLABS_SQL = (
    "select src, dest, paper_id, title from saved_collabs where src = " + HUB_ID_SQL + " or dest = " + HUB_ID_SQL
)
JOINT_PAPERS_SQL = (
    "with " + HEAVIEST_PAIR_SQL_CTE + " select c.src, c.dest, c.paper_id, c.title from saved_collabs c, pair "
    "where (c.src = pair.a and c.dest = pair.b) or (c.src = pair.b and c.dest = pair.a)"
)
COAUTHORS_SQL = (
    "select distinct case when src = h.id then dest else src end as coauthor from saved_collabs, "
    "(select " + HUB_ID_SQL + " as id) h where (src = h.id or dest = h.id) and src <> dest"
)
NAMED_COLLABS_SQL = (
    "select c.src, a1.name as author_1, c.dest, a2.name as author_2, c.title, c.paper_id from saved_collabs c "
    "left join saved_authors a1 on a1.id = c.src left join saved_authors a2 on a2.id = c.dest"
)

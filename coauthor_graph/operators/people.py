"""One author for all spellings of a name, in a saved graph and the papers added to it.

Names whose keys are equal (see :func:`~coauthor_graph.functions.text.name_key`)
count as one person: the key leaves out case, white-space runs and the Unicode
form. Keys are worked out once for each distinct name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coauthor_graph.functions.text import name_key
from coauthor_graph.operators import build
from coauthor_graph.operators.numbering import number_rows
from coauthor_graph.operators.stats import NAME_KEY_SQL_EXPR
from coauthor_graph.session import ensure_checkpoint_dir


@dataclass
class MergedGraph:
    """``authors``: ``id, name, name_key``; ``merged_ids``: ``id, author_id`` for every saved id; ``collabs``: the edges."""

    authors: DataFrame
    merged_ids: DataFrame
    collabs: DataFrame


def merge_spellings(authors: DataFrame, collabs: DataFrame, papers: DataFrame) -> MergedGraph:
    """Add ``papers`` to a saved graph, with one author for all spellings of a name.

    An author keeps the smallest saved id of its spellings, and the name saved with
    it. New authors follow the largest saved id, in the order in which they first
    appear, and have the spelling found there. All edge rows stay, repeats
    too; an edge between two spellings becomes a self-loop. Saved ends that the
    dictionary lacks keep their ids.
    """
    ensure_checkpoint_dir(authors.sparkSession)
    saved = authors.select("id", "name").withColumn("name_key", name_key("name")).checkpoint()
    people = saved.groupBy("name_key").agg(F.min(F.struct("id", "name")).alias("p")).select("p.id", "p.name", "name_key")
    first = build.first_appearances(build.authorships(papers).where("name is not null")).withColumn("name_key", name_key("name")).checkpoint()
    unseen = (first.join(people, "name_key", "left_anti").groupBy("name_key")
              .agg(F.min(F.struct("first_seq", "first_pos", "name")).alias("f")).select("name_key", "f.*"))
    merged = people.unionByName(
        number_rows(unseen, ["first_seq", "first_pos"], "id", build.max_id(authors) + 1).select("id", "name", "name_key")).checkpoint()

    by_key = merged.select("name_key", F.col("id").alias("author_id"))
    merged_ids = saved.join(by_key, "name_key").select("id", "author_id").checkpoint()
    # Most saved ids stay, so the edges only meet those that change. Read back from a checkpoint, they
    # leave Spark free to split the edges of a prolific author over several tasks.
    changed = merged_ids.where("id <> author_id").checkpoint()
    ends = {end: F.coalesce(f"new_{end}", end).alias(end) for end in ("src", "dest")}
    kept = (collabs.join(changed.toDF("src", "new_src"), "src", "left").join(changed.toDF("dest", "new_dest"), "dest", "left")
            .select(ends["src"], ends["dest"], "paper_id", "title"))
    spellings = first.join(by_key, "name_key").select("name", F.col("author_id").alias("id"), "occurrences").checkpoint()
    added = build.pairs_from_ids(build.bylines_as_ids(papers, spellings, spellings.select("name", "occurrences")))
    return MergedGraph(merged, merged_ids, kept.unionByName(build.edge_list(added)))


# --- reference SQL (DuckDB, over the input tables as views) ---------------------------------

MERGE_SPELLINGS_SQL = (
    "with " + build.ELEMENTS_SQL_CTE + ", saved as (select id, " + NAME_KEY_SQL_EXPR + " as name_key from saved_authors), "
    "known as (select name_key, min(id) as author_id from saved group by name_key), "
    "keyed as (select seq, pos, paper_id, " + NAME_KEY_SQL_EXPR + " as name_key from elements where name is not null), "
    "unseen as (select name_key, min((seq, pos)) as k from keyed where name_key not in (select name_key from known) group by name_key), "
    "people as (select * from known union all select name_key, (select max(id) from saved_authors) + row_number() over (order by k) from unseen), "
    "became as (select id, author_id from saved join known using (name_key)), "
    "encoded as (select seq, pos, paper_id, author_id from keyed join people using (name_key)) "
    "select coalesce(s.author_id, c.src) as src, coalesce(d.author_id, c.dest) as dest, paper_id, title "
    "from saved_collabs c left join became s on s.id = c.src left join became d on d.id = c.dest union all "
    "select a.author_id, b.author_id, a.paper_id, p.title from encoded a join encoded b on a.seq = b.seq and a.pos < b.pos join papers p on p.seq = a.seq"
)

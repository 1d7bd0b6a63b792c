"""Data checks run before a graph build or on a saved graph.

Each check is one aggregate; the metrics of a report are gathered as
scalars and returned as a single row, so no check needs a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coauthor_graph.functions.text import ABS_MARKER, paper_id
from coauthor_graph.operators import build
from coauthor_graph.session import checkpoint_counted, ensure_checkpoint_dir

#: Up to so many unknown ids are sent to all tasks that read the edges.
IDS_SENT = 1 << 20


def _one_row(spark, values: dict[str, int]) -> DataFrame:
    schema = ", ".join(f"{k} bigint" for k in values)
    return spark.createDataFrame([tuple(int(v or 0) for v in values.values())], schema)


def graph_validate(authors: DataFrame, collabs: DataFrame) -> DataFrame:
    """Loops, repeated rows, dangling ids, blank and duplicate names, isolated authors."""
    edge_stats = collabs.agg(
        F.count(F.lit(1)).alias("edges"),
        F.sum(F.when(F.col("src") == F.col("dest"), 1).otherwise(0)).alias("self_loops"),
        F.count_distinct(F.struct("src", "dest", "paper_id", "title")).alias("distinct_rows"),
    ).first()
    # The ids that the dictionary lacks are few; looked for among the different ends first, they spare
    # the edge rows, of which one author can hold a large share, a join with the whole dictionary.
    ensure_checkpoint_dir(authors.sparkSession)
    ends = collabs.select(F.explode(F.array("src", "dest")).alias("id")).distinct().checkpoint()
    unknown, found = checkpoint_counted(ends.join(authors.select("id"), "id", "left_anti"))
    sent = F.broadcast(unknown) if found["rows"] <= IDS_SENT else unknown
    no_src, no_dest = (sent.select(F.col("id").alias(end), F.lit(True).alias(f"no_{end}")) for end in ("src", "dest"))
    dangling = (
        collabs.select("src", "dest").join(no_src, "src", "left").join(no_dest, "dest", "left")
        .where("no_src or no_dest or src is null or dest is null").count()
    )
    author_stats = authors.agg(
        F.count(F.lit(1)).alias("authors"),
        F.sum(F.when(F.col("name") == F.lit(""), 1).otherwise(0)).alias("blank_names"),
    ).first()
    duplicate_names = (
        authors.groupBy("name").agg(F.count_distinct("id").alias("n")).where(F.col("n") > 1).count()
    )
    isolated = authors.select("id").distinct().join(ends, "id", "left_anti").count()
    return _one_row(authors.sparkSession, {
        "authors": author_stats["authors"],
        "edges": edge_stats["edges"],
        "self_loops": edge_stats["self_loops"],
        "repeated_rows": edge_stats["edges"] - edge_stats["distinct_rows"],
        "dangling_rows": dangling,
        "blank_names": author_stats["blank_names"],
        "duplicate_names": duplicate_names,
        "isolated_authors": isolated,
    })


def graph_reconcile(authors: DataFrame, collabs: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per paper, the edges its deliveries should have left in the graph against those it has.

    Returns ``paper_id, expected, saved, missing, surplus, status`` for every paper
    with an edge on either side. Edges match one to one on both ids and the paper.
    A name that the dictionary lacks, or a NULL one, still leads to expected
    edges, which are then missing. ``status`` is ``unsaved`` (no saved edge),
    ``unlogged`` (no expected one), ``equal`` or ``differs``.

    Only the pairs of known names are made; how many edges a byline should give
    follows from its length.
    """
    logged = deliveries.where("entry_id is not null and size(authors) > 1")
    names = F.size("authors").cast("bigint")
    expected = logged.select(paper_id("entry_id").alias("paper_id"), F.expr("0L").alias("saved"), F.expr("0L").alias("matched"),
                             (names * (names - 1) / 2).cast("bigint").alias("expected"))
    known = build.pairs_from_ids(build.bylines_as_ids(logged, build.smallest_ids(authors)))
    ends = ["src", "dest", "paper_id"]
    edges = (known.select(*ends, F.lit(1).alias("due"), F.lit(0).alias("there"))
             .unionByName(collabs.select(*ends, F.lit(0).alias("due"), F.lit(1).alias("there")))
             .groupBy(ends).agg(F.sum("due").alias("due"), F.sum("there").alias("saved"))
             .select("paper_id", "saved", F.least("due", "saved").alias("matched"), F.expr("0L").alias("expected")))
    status = (F.when(F.col("saved") == 0, "unsaved").when(F.col("expected") == 0, "unlogged")
              .when((F.col("missing") == 0) & (F.col("surplus") == 0), "equal").otherwise("differs"))
    return (expected.unionByName(edges).groupBy("paper_id")
            .agg(*(F.sum(c).alias(c) for c in ("expected", "saved", "matched")))
            .select("paper_id", "expected", "saved", (F.col("expected") - F.col("matched")).alias("missing"),
                    (F.col("saved") - F.col("matched")).alias("surplus"))
            .withColumn("status", status))


def papers_validate(papers: DataFrame) -> DataFrame:
    """Defects of harvested metadata that change ids, edges and searches."""
    spark = papers.sparkSession
    n_names = F.coalesce(F.size("authors"), F.lit(0))
    # A byline holds a repeated exact name when de-duplicating shortens it.
    repeated = F.coalesce(F.size(F.array_distinct("authors")) < F.size("authors"), F.lit(False))
    blanks = F.coalesce(F.size(F.filter("authors", lambda n: n == F.lit(""))), F.lit(0))
    row_stats = papers.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("entry_id").isNull(), 1).otherwise(0)).alias("null_entry_ids"),
        F.sum(F.when(F.col("entry_id").isNotNull() & (F.instr("entry_id", ABS_MARKER) == 0), 1)
              .otherwise(0)).alias("ids_without_abs"),
        F.sum(F.when(F.col("title").isNull(), 1).otherwise(0)).alias("null_titles"),
        F.sum(F.when(n_names == 0, 1).otherwise(0)).alias("empty_bylines"),
        F.sum(blanks).alias("blank_names"),
        F.sum(F.when(repeated, 1).otherwise(0)).alias("repeated_names"),
        F.sum(F.when(n_names > 100, 1).otherwise(0)).alias("large_bylines"),
    ).first()
    # A row is a redelivery when its entry id already arrived at a smaller seq:
    # the window is partitioned by entry id, so each group is one paper's deliveries.
    first_seq = F.min("seq").over(Window.partitionBy("entry_id"))
    redelivered = (
        papers.where(F.col("entry_id").isNotNull())
        .select("seq", first_seq.alias("first_seq"))
        .where(F.col("seq") > F.col("first_seq"))
        .count()
    )
    values = row_stats.asDict()
    ordered = {
        "rows": values["rows"],
        "null_entry_ids": values["null_entry_ids"],
        "ids_without_abs": values["ids_without_abs"],
        "redelivered_rows": redelivered,
        "null_titles": values["null_titles"],
        "empty_bylines": values["empty_bylines"],
        "blank_names": values["blank_names"],
        "repeated_names": values["repeated_names"],
        "large_bylines": values["large_bylines"],
    }
    return _one_row(spark, ordered)


# --- reference SQL (DuckDB, over the input tables as views) ---------------------------------

GRAPH_VALIDATE_SQL = (
    "select (select count(*) from saved_authors) as authors, "
    "(select count(*) from saved_collabs) as edges, "
    "(select count(*) from saved_collabs where src = dest) as self_loops, "
    "(select count(*) from saved_collabs) - (select count(*) from (select distinct src, dest, paper_id, title "
    "from saved_collabs)) as repeated_rows, "
    "(select count(*) from saved_collabs c where c.src not in (select id from saved_authors) "
    "or c.dest not in (select id from saved_authors)) as dangling_rows, "
    "(select count(*) from saved_authors where name = '') as blank_names, "
    "(select count(*) from (select name from saved_authors group by name having count(distinct id) > 1)) "
    "as duplicate_names, "
    "(select count(*) from (select distinct id from saved_authors) a where a.id not in "
    "(select src from saved_collabs union select dest from saved_collabs)) as isolated_authors"
)

PAPERS_VALIDATE_SQL = (
    "select count(*) as rows, "
    "count(*) filter (where entry_id is null) as null_entry_ids, "
    "count(*) filter (where entry_id is not null and strpos(entry_id, '/abs/') = 0) as ids_without_abs, "
    "(select count(*) from papers p where p.entry_id is not null and exists (select 1 from papers q "
    "where q.entry_id = p.entry_id and q.seq < p.seq)) as redelivered_rows, "
    "count(*) filter (where title is null) as null_titles, "
    "count(*) filter (where coalesce(len(authors), 0) = 0) as empty_bylines, "
    "coalesce(sum(coalesce(len(list_filter(authors, lambda n: n = '')), 0)), 0) as blank_names, "
    "count(*) filter (where len(list_distinct(authors)) < len(authors)) as repeated_names, "
    "count(*) filter (where coalesce(len(authors), 0) > 100) as large_bylines from papers"
)

GRAPH_RECONCILE_SQL = (
    "with logged as (select seq, " + build.PAPER_ID_SQL_EXPR + " as paper_id, generate_subscripts(authors, 1) as pos, unnest(authors) as name "
    "from deliveries where entry_id is not null), "
    "known as (select name, min(id) as id from saved_authors group by name), "
    "ends as (select l.seq, l.paper_id, l.pos, k.id from logged l left join known k on k.name = l.name), "
    "due as (select a.paper_id, a.id as src, b.id as dest, count(*) as n from ends a join ends b on a.seq = b.seq and a.pos < b.pos group by all), "
    "there as (select paper_id, src, dest, count(*) as n from saved_collabs group by all), "
    "both_sides as (select coalesce(d.paper_id, t.paper_id) as paper_id, coalesce(d.n, 0) as due, coalesce(t.n, 0) as there "
    "from due d full join there t on d.paper_id = t.paper_id and d.src = t.src and d.dest = t.dest), "
    "papers_ as (select paper_id, sum(due)::bigint as expected, sum(there)::bigint as saved, sum(greatest(due - there, 0))::bigint as missing, "
    "sum(greatest(there - due, 0))::bigint as surplus from both_sides group by paper_id) "
    "select *, case when saved = 0 then 'unsaved' when expected = 0 then 'unlogged' when missing + surplus = 0 then 'equal' else 'differs' end as status from papers_"
)

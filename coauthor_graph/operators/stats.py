"""Aggregates over papers and saved graphs: sizes, degrees, weights, hubs.

All of them are ``groupBy`` aggregations with map-side partial aggregation,
so a prolific author costs one partial row per map task rather than one
task holding all of its rows. Approximate counts use HyperLogLog++ sketches,
which merge map side and never shuffle the rows they count.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coauthor_graph.functions.text import name_key
from coauthor_graph.operators.search import SIX_CATEGORIES

# Relative standard deviation asked of the HyperLogLog++ sketches; the
# promised bound of 2% is four standard deviations away.
SKETCH_RSD = 0.005


def graph_counts(authors: DataFrame, collabs: DataFrame) -> DataFrame:
    """One row: number of authors and of edge rows (repeats and self-loops counted)."""
    n_authors = authors.count()
    n_edges = collabs.count()
    return authors.sparkSession.createDataFrame(
        [(n_authors, n_edges)], "authors bigint, edges bigint"
    )


def incidence(collabs: DataFrame) -> DataFrame:
    """Each edge row seen from both ends: ``id, other, paper_id``; a self-loop once."""
    both = F.array(
        F.struct(F.col("src").alias("id"), F.col("dest").alias("other")),
        F.struct(F.col("dest").alias("id"), F.col("src").alias("other")),
    )
    ends = F.when(F.col("src") == F.col("dest"), F.slice(both, 1, 1)).otherwise(both)
    return collabs.select(F.explode(ends).alias("e"), "paper_id").select("e.id", "e.other", "paper_id")


def author_degrees(authors: DataFrame, collabs: DataFrame) -> DataFrame:
    """Per vertex: distinct co-authors, distinct papers with co-authors, edge rows.

    Vertices are dictionary ids and every edge end; authors without edges
    get zeros, and edge ends missing from the dictionary get a NULL name.
    """
    inc = incidence(collabs)
    rows = inc.groupBy("id").agg(
        F.count(F.lit(1)).alias("edge_rows"),
        F.countDistinct("paper_id").alias("papers"),
    )
    others = (
        inc.where(F.col("other") != F.col("id")).select("id", "other").distinct()
        .groupBy("id").agg(F.count(F.lit(1)).alias("coauthors"))
    )
    stats = rows.join(others, "id", "left")
    return (
        authors.select("id", "name")
        .join(stats, "id", "full")
        .select(
            "id",
            "name",
            F.coalesce("coauthors", F.lit(0)).cast("bigint").alias("coauthors"),
            F.coalesce("papers", F.lit(0)).cast("bigint").alias("papers"),
            F.coalesce("edge_rows", F.lit(0)).cast("bigint").alias("edge_rows"),
        )
    )


def pair_paper_counts(collabs: DataFrame) -> DataFrame:
    """Per unordered pair of different ids: edge rows and distinct papers joining them."""
    return (
        collabs.where(F.col("src") != F.col("dest"))
        .select(F.least("src", "dest").alias("u"), F.greatest("src", "dest").alias("v"), "paper_id")
        .groupBy("u", "v")
        .agg(F.count(F.lit(1)).alias("edge_rows"), F.countDistinct("paper_id").alias("papers"))
    )


def name_papers(papers: DataFrame) -> DataFrame:
    """Per exact non-empty name: the number of paper rows whose byline holds it."""
    return (
        papers.select(F.explode(F.array_distinct("authors")).alias("name"))
        .where(F.col("name") != F.lit(""))
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("papers"))
    )


def top_authors(papers: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` names on most papers, ties by name in code-point order, ranked 1..k.

    A distributed top-k: each task keeps its own best k, then k rows per
    task meet; ranking the final k rows is a window over k rows only.
    """
    best = name_papers(papers).orderBy(F.desc("papers"), F.asc("name")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("papers"), F.asc("name")))
    return best.select(rank.cast("int").alias("rank"), "name", "papers")


def approx_author_count(papers: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """An estimate of the number of distinct exact names ('' included)."""
    return papers.select(F.explode("authors").alias("name")).agg(
        F.approx_count_distinct("name", rsd).cast("double").alias("authors")
    )


def approx_coauthor_pairs(papers: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """An estimate of the distinct unordered pairs of different names sharing a byline.

    Pairs are generated per paper and fed straight into the sketch, keyed by
    a 64-bit hash of the ordered pair, so the pairs are never shuffled.
    """
    names = papers.select(F.array_distinct("authors").alias("names")).where(F.size("names") > 1)
    first = names.select("names", F.posexplode("names").alias("i", "a"))
    pairs = first.select(
        "a", F.explode(F.slice(F.col("names"), F.col("i") + 2, F.size("names"))).alias("b")
    )
    key = F.xxhash64(F.least("a", "b"), F.greatest("a", "b"))
    return pairs.agg(F.approx_count_distinct(key, rsd).cast("double").alias("pairs"))


def name_spellings(papers: DataFrame) -> DataFrame:
    """Per distinct raw name: its spelling-insensitive key and occurrence count.

    The key is computed once per distinct raw name, not once per element.
    """
    elements = papers.select(F.explode("authors").alias("name"))
    raw = elements.groupBy("name").agg(F.count(F.lit(1)).alias("occurrences"))
    return raw.withColumn("name_key", name_key("name")).where(F.col("name_key") != F.lit(""))


def name_variants(papers: DataFrame) -> DataFrame:
    """Keys with at least two raw spellings: sorted variants and total occurrences."""
    return (
        name_spellings(papers)
        .groupBy("name_key")
        .agg(
            F.array_sort(F.collect_list("name")).alias("variants"),
            F.sum("occurrences").cast("bigint").alias("occurrences"),
        )
        .where(F.size("variants") >= 2)
    )


def author_dictionary_normalized(papers: DataFrame) -> DataFrame:
    """Dictionary over spelling-insensitive keys: ``id, name_key, name, variants``.

    ``name`` is the raw spelling at the key's first appearance; ids follow
    first appearance by (seq, byline position) as in the exact dictionary.
    """
    from coauthor_graph.operators.build import authorships, first_appearances
    from coauthor_graph.operators.numbering import number_rows

    first = first_appearances(authorships(papers).select("seq", "pos", "name"))
    keyed = first.withColumn("name_key", name_key("name")).where(F.col("name_key") != F.lit(""))
    per_key = keyed.groupBy("name_key").agg(
        F.min(F.struct("first_seq", "first_pos", "name")).alias("f"),
        F.count(F.lit(1)).cast("int").alias("variants"),
    ).select("name_key", "f.first_seq", "f.first_pos", F.col("f.name").alias("name"), "variants")
    return number_rows(per_key, ["first_seq", "first_pos"], "id").select("id", "name_key", "name", "variants")


def separate_hash(values: DataFrame, hashed: Callable[..., Column] = F.xxhash64) -> Callable[[Column], Column]:
    """A 64-bit hash that no two different values of the only column of ``values`` share.

    Seeds are tried until one keeps all values apart; the first nearly always does.
    """
    column, distinct = values.columns[0], values.distinct()
    for seed in itertools.count():
        shared = distinct.groupBy(hashed(F.lit(seed), F.col(column)).alias("hash")).count().where("count > 1")
        if shared.isEmpty():
            return lambda value: hashed(F.lit(seed), value)


def _pairs(rows: DataFrame, *keep: str) -> DataFrame:
    """Unordered pairs ``a < b`` of different ``ids`` of a row, with the columns of ``keep``, partitioned by pair."""
    first = rows.select(*keep, "ids", F.posexplode("ids").alias("i", "one"))
    pairs = first.select(*keep, "one", F.explode(F.slice(F.col("ids"), F.col("i") + 2, F.size("ids"))).alias("two"))
    return pairs.select(*keep, F.least("one", "two").alias("a"), F.greatest("one", "two").alias("b")).repartition("a", "b")


def category_gain(papers: DataFrame, main: tuple[str, ...] = SIX_CATEGORIES) -> DataFrame:
    """What every further category would add to the papers of ``main``: ``category, papers, authors, pairs``.

    Counts the papers outside the main dataset that hold the category, and the
    names and pairs of co-authors in their bylines that no paper of the main
    dataset has. Each category is judged alone; one that is only found together
    with the main categories gets zeros.

    Pairs are by far the most rows. Each one is shuffled once, as two hashes that
    stand for the names, and its categories are told apart only after that.
    """
    rows = papers.where("categories is not null").select(
        F.array_distinct(F.array_compact("categories")).alias("category"), F.array_distinct(F.array_compact("authors")).alias("names"),
        F.coalesce(F.arrays_overlap("categories", F.array(*map(F.lit, main))), F.lit(False)).alias("is_main"))
    name_id = separate_hash(rows.select(F.explode("names").alias("name")))
    old, new = rows.where("is_main"), rows.where("not is_main")
    held = rows.select(F.explode("category").alias("category"), (~F.col("is_main")).cast("bigint").alias("papers"))
    # Repeats go before the comparison with the main dataset, so that a prolific author has one row for each category.
    names = new.select("category", F.explode("names").alias("name")).select(F.explode("category").alias("category"), "name").distinct()
    old_pairs, new_pairs = (_pairs(some.withColumn("ids", F.transform("names", name_id)), *keep) for some, keep in ((old, ()), (new, ("category",))))
    pairs = new_pairs.join(old_pairs, ["a", "b"], "left_anti").select(F.explode("category").alias("category"), "a", "b").distinct()
    gains = [
        held.where(~F.col("category").isin(*main)).groupBy("category").agg(F.sum("papers").alias("papers")),
        names.join(old.select(F.explode("names").alias("name")).distinct(), "name", "left_anti").groupBy("category").agg(F.count(F.lit(1)).alias("authors")),
        pairs.groupBy("category").agg(F.count(F.lit(1)).alias("pairs")),
    ]
    found = gains[0].join(gains[1], "category", "left").join(gains[2], "category", "left")
    return found.select("category", "papers", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("authors", "pairs")))


# --- reference SQL (DuckDB, over the input tables as views) ---------------------------------

GRAPH_COUNTS_SQL = (
    "select (select count(*) from saved_authors) as authors, (select count(*) from saved_collabs) as edges"
)

# Edge rows seen from both ends (a self-loop once).
INCIDENCE_SQL_CTE = (
    "inc as (select src as id, dest as other, paper_id from saved_collabs union all "
    "select dest, src, paper_id from saved_collabs where src <> dest)"
)

AUTHOR_DEGREES_SQL = (
    "with " + INCIDENCE_SQL_CTE + ", s as (select id, count(*) as edge_rows, count(distinct paper_id) as papers, "
    "count(distinct case when other <> id then other end) as coauthors from inc group by id) "
    "select coalesce(a.id, s.id) as id, a.name, coalesce(s.coauthors, 0) as coauthors, "
    "coalesce(s.papers, 0) as papers, coalesce(s.edge_rows, 0) as edge_rows "
    "from saved_authors a full join s on a.id = s.id"
)

PAIR_PAPER_COUNTS_SQL = (
    "select least(src, dest) as u, greatest(src, dest) as v, count(*) as edge_rows, "
    "count(distinct paper_id) as papers from saved_collabs where src <> dest group by 1, 2"
)

TOP_AUTHORS_SQL = (
    "select (row_number() over (order by papers desc, name))::int as rank, name, papers from ("
    "select name, count(*) as papers from (select unnest(list_distinct(authors)) as name from papers) "
    "where name <> '' group by name order by papers desc, name limit 20)"
)

# Spelling-insensitive key: NFC, lower case, white-space runs to one space, trimmed.
NAME_KEY_SQL_EXPR = "trim(regexp_replace(lower(nfc_normalize(name)), '\\s+', ' ', 'g'))"

NAME_VARIANTS_SQL = (
    "with e as (select unnest(authors) as name from papers), k as (select " + NAME_KEY_SQL_EXPR
    + " as name_key, name from e) select name_key, list_sort(list(distinct name)) as variants, "
    "count(*) as occurrences from k where name_key <> '' group by name_key having count(distinct name) >= 2"
)

AUTHOR_DICTIONARY_NORMALIZED_SQL = (
    "with e as (select seq, (generate_subscripts(authors, 1) - 1) as pos, unnest(authors) as name from papers), "
    "k as (select seq, pos, name, " + NAME_KEY_SQL_EXPR + " as name_key from e), "
    "g as (select name_key, min((seq, pos)) as first, arg_min(name, (seq, pos)) as name, "
    "count(distinct name)::int as variants from k where name_key <> '' group by name_key) "
    "select (row_number() over (order by first) - 1)::bigint as id, name_key, name, variants from g"
)

CATEGORY_GAIN_SQL = (
    "with p as (select seq, categories, authors, coalesce(list_has_any(categories, " + str(list(SIX_CATEGORIES)) + "), false) as is_main "
    "from papers where categories is not null), "
    "held as (select distinct seq, is_main, unnest(categories) as category from p), "
    "names as (select distinct seq, is_main, unnest(authors) as name from p), "
    "pairs as (select x.seq, x.is_main, x.name as a, y.name as b from names x join names y on x.seq = y.seq and x.name < y.name), "
    "gained_papers as (select category, count(*) filter (not is_main) as papers from held group by category), "
    "gained_names as (select category, count(distinct name) as authors from held join names n using (seq) "
    "where not n.is_main and name is not null and name not in (select name from names where is_main and name is not null) group by category), "
    "gained_pairs as (select category, count(distinct (a, b)) as pairs from held join pairs q using (seq) "
    "where not q.is_main and (a, b) not in (select (a, b) from pairs where is_main) group by category) "
    "select category, papers, coalesce(authors, 0) as authors, coalesce(pairs, 0) as pairs from gained_papers "
    "left join gained_names using (category) left join gained_pairs using (category) "
    "where category is not null and category not in " + str(SIX_CATEGORIES)
)

"""Searching papers by title, abstract, author and category.

A search is a ``Column`` predicate, so users compose them with ``&``, ``|``
and ``~`` the way the remote service composes ``AND``, ``OR`` and
``ANDNOT``. Matching rules: the text is lower-cased, every run of characters
that are not Unicode letters or digits becomes one space, and the result is
padded with spaces; a term matches when its own normal form, trimmed and
padded, occurs in it. There is no stemming. An author term must match
within one byline name. Categories match exactly. A NULL field never
matches, so ``ANDNOT`` keeps a row whose excluded field is NULL.

Hits are ordered by ``seq``, the arrival order. A page request counts the hits
by blocks of ``seq`` and ranks only those blocks that hold the page, so it never
sorts or moves the whole hit list.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coauthor_graph.functions.text import any_name_matches, text_matches
from coauthor_graph.operators.numbering import number_rows

# A page request counts hits in blocks of 2 ** this many ``seq`` values.
PAGE_BLOCK_BITS = 14

# The six statistics categories whose union defines the main dataset.
SIX_CATEGORIES = ("stat.ML", "stat.AP", "stat.CO", "stat.ME", "stat.OT", "stat.TH")

# The search text of that union, as sent to the service.
SIX_CATEGORY_QUERY = "+OR+".join(f"cat:{c}" for c in SIX_CATEGORIES)


def not_null(pred: Column) -> Column:
    """Turn a NULL outcome into False so that negation keeps such rows."""
    return F.coalesce(pred, F.lit(False))


def title_has(term: str) -> Column:
    """``ti:`` search: a word or phrase of the title."""
    return not_null(text_matches("title", term))


def abstract_has(term: str) -> Column:
    return not_null(text_matches("summary", term))


def any_field_has(term: str) -> Column:
    """``all:`` search: the title or the abstract."""
    return title_has(term) | abstract_has(term)


def author_has(term: str) -> Column:
    """``au:`` search: a word or phrase within one byline name."""
    return any_name_matches("authors", term)


def in_category(category: str) -> Column:
    """``cat:`` search: primary or cross-listed, exact."""
    return not_null(F.array_contains(F.col("categories"), F.lit(category)))


def in_any_category(categories: Iterable[str]) -> Column:
    """Listed in at least one of the categories, exact; NULL never matches."""
    wanted = F.array(*[F.lit(c) for c in categories])
    return not_null(F.arrays_overlap(F.col("categories"), wanted))


# Field codes of the service's search syntax and the predicate each one builds.
FIELDS = {
    "ti": title_has,
    "abs": abstract_has,
    "au": author_has,
    "cat": in_category,
    "all": any_field_has,
}


def search_field(field: str, term: str) -> Column:
    """The predicate of one ``field:term`` search, for a field code of :data:`FIELDS`."""
    if field not in FIELDS:
        raise ValueError(f"unknown search field {field!r}; expected one of {sorted(FIELDS)}")
    return FIELDS[field](term)


def search_phrase(field: str, phrase: str) -> Column:
    """A quoted phrase: its words must occur consecutively (within one name for ``au``)."""
    return search_field(field, phrase)


def search(papers: DataFrame, predicate: Column) -> DataFrame:
    """The papers matching a predicate, one row per matching row.

    Combine predicates with ``&`` (AND), ``|`` (OR) and ``& ~`` (ANDNOT).
    """
    return papers.where(predicate)


def search_count(papers: DataFrame, predicate: Column) -> DataFrame:
    """All hits of a search regardless of paging: one row, ``hits``."""
    return papers.where(predicate).agg(F.count(F.lit(1)).alias("hits"))


def _page_and_total(papers: DataFrame, predicate: Column | None, start: int, max_results: int) -> tuple[DataFrame, int]:
    """One page of hits with their ``rank``, and the number of all hits.

    A first scan counts the hits in blocks of ``seq``. The page then reads and
    ranks only the few blocks that hold it; the ``seq`` range reaches the file scan.
    """
    hits = papers if predicate is None else papers.where(predicate)
    blocks = hits.groupBy(F.shiftright("seq", PAGE_BLOCK_BITS).alias("block")).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy(F.asc_nulls_last("block")).rowsBetween(Window.unboundedPreceding, -1)
    placed = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    holds = F.col("block").isNotNull() & (F.col("before") < start + max_results) & (F.col("before") + F.col("n") > start)
    at = placed.agg(F.sum("n").alias("hits"), F.min(F.when(holds, F.col("block"))).alias("first"),
                    F.max(F.when(holds, F.col("block"))).alias("last"), F.min(F.when(holds, F.col("before"))).alias("before")).first()
    if at["first"] is None:
        return hits.where(F.lit(False)).withColumn("rank", F.lit(0).cast("bigint")), at["hits"] or 0
    near = hits.where(F.col("seq").between(at["first"] << PAGE_BLOCK_BITS, ((at["last"] + 1) << PAGE_BLOCK_BITS) - 1))
    ranked = number_rows(near, ["seq"], "rank", at["before"])
    return ranked.where((F.col("rank") >= start) & (F.col("rank") < start + max_results)), at["hits"]


def search_page(papers: DataFrame, predicate: Column | None, start: int = 0,
                max_results: int = 10) -> DataFrame:
    """Hits with ``start <= rank < start + max_results``, in stable arrival order."""
    return _page_and_total(papers, predicate, start, max_results)[0]


def search_listing(papers: DataFrame, predicate: Column, start: int = 0,
                   max_results: int = 2) -> DataFrame:
    """One page of hits with the total of all hits on every row."""
    page, total = _page_and_total(papers, predicate, start, max_results)
    return page.select(
        F.lit(total).cast("bigint").alias("total_hits"), "rank", "title", "authors", "published", "entry_id"
    )


def harvest_limit(papers: DataFrame, categories: Iterable[str] = SIX_CATEGORIES,
                  request: int = -1) -> DataFrame:
    """The first ``request`` papers in any of the categories by ``seq``, or all for -1."""
    hits = papers.where(in_any_category(categories))
    if request < 0:
        return hits
    return number_rows(hits, ["seq"], "_rank").where(F.col("_rank") < request).drop("_rank")


def paper_listing(papers: DataFrame) -> DataFrame:
    """Title, byline joined by ', ', publication time and entry id of every paper."""
    byline = F.coalesce(F.array_join(F.col("authors"), ", "), F.lit(""))
    return papers.select("seq", "title", byline.alias("authors"), "published", "entry_id")


# --- reference SQL (DuckDB, over the input tables as views) ---------------------------------


def norm_sql(expr: str) -> str:
    """The search normal form of a SQL text expression."""
    return f"(' ' || regexp_replace(lower({expr}), '[^\\p{{L}}\\p{{N}}]+', ' ', 'g') || ' ')"


def term_sql(term: str) -> str:
    """The trimmed and padded normal form of a literal term."""
    quoted = "'" + term.replace("'", "''") + "'"
    return f"(' ' || trim({norm_sql(quoted)}) || ' ')"


def has_sql(expr: str, term: str) -> str:
    return f"coalesce(strpos({norm_sql(expr)}, {term_sql(term)}) > 0, false)"


def name_has_sql(term: str) -> str:
    return f"coalesce(list_bool_or(list_transform(authors, lambda n: {has_sql('n', term)})), false)"


def category_sql(category: str) -> str:
    return f"coalesce(list_contains(categories, '{category}'), false)"


SIX_CATEGORIES_SQL_PRED = (
    "coalesce(list_has_any(categories, [" + ", ".join(f"'{c}'" for c in SIX_CATEGORIES) + "]), false)"
)

# The most prolific exact name (papers whose byline holds it; ties by name).
TOP_NAME_SQL = (
    "(select name from (select unnest(list_distinct(authors)) as name from papers) where name <> '' "
    "group by name order by count(*) desc, name limit 1)"
)
SECOND_NAME_SQL = (
    "(select name from (select unnest(list_distinct(authors)) as name from papers) where name <> '' "
    "group by name order by count(*) desc, name limit 1 offset 1)"
)

SEARCH_SIX_CATEGORIES_SQL = "select seq, entry_id, primary_category from papers where " + SIX_CATEGORIES_SQL_PRED
HARVEST_LIMIT_SQL = "select seq, entry_id, title, authors, categories from papers where " + SIX_CATEGORIES_SQL_PRED
SEARCH_COUNT_SQL = (
    "select count(*) as hits from papers where " + has_sql("title", "graph") + " and " + category_sql("stat.TH")
)
SEARCH_PAGE_SQL = (
    "select rank, seq, entry_id, title from (select (row_number() over (order by seq) - 1) as rank, seq, "
    "entry_id, title from papers where " + has_sql("title", "graph") + ") where rank >= 0 and rank < 10"
)
SEARCH_LISTING_SQL = (
    "with hits as (select (row_number() over (order by seq) - 1) as rank, title, authors, published, entry_id "
    "from papers where " + has_sql("title", "graph") + " and " + category_sql("stat.TH") + ") "
    "select (select count(*) from hits) as total_hits, rank, title, authors, published, entry_id "
    "from hits where rank >= 0 and rank < 2"
)
PAPER_LISTING_SQL = (
    "select seq, title, coalesce(array_to_string(authors, ', '), '') as authors, published, entry_id from papers"
)
SEARCH_TITLE_WORD_SQL = "select seq, entry_id, title from papers where " + has_sql("title", "graph")
SEARCH_TITLE_PHRASE_SQL = "select seq, entry_id, title from papers where " + has_sql("title", "graph cuts")
SEARCH_ALL_FIELDS_SQL = (
    "select seq, entry_id, title from papers where " + has_sql("title", "lstm") + " or " + has_sql("summary", "lstm")
)
SEARCH_CATEGORY_SQL = "select seq, entry_id, categories from papers where " + category_sql("stat.TH")
SEARCH_AND_SQL = (
    "select seq, entry_id, title, categories from papers where " + has_sql("title", "graph")
    + " and " + category_sql("stat.TH")
)
SEARCH_ANDNOT_SQL = (
    "select seq, entry_id, title, categories from papers where " + has_sql("title", "graph")
    + " and not " + category_sql("stat.TH")
)


def _name_term_sql(term_expr: str) -> str:
    """Author match for a term given as a SQL expression (a scalar subquery)."""
    padded = f"(' ' || trim({norm_sql(term_expr)}) || ' ')"
    return (f"seq in (select seq from (select seq, unnest(authors) as n from papers) "
            f"where strpos({norm_sql('n')}, {padded}) > 0)")


SEARCH_AUTHOR_SQL = (
    "select seq, entry_id, authors from papers where "
    + _name_term_sql("regexp_extract(trim(" + TOP_NAME_SQL + "), '(\\S+)$', 1)")
)
SEARCH_AUTHOR_PHRASE_SQL = "select seq, entry_id, authors from papers where " + _name_term_sql(TOP_NAME_SQL)
SEARCH_OR_SQL = (
    "select seq, entry_id, authors from papers where " + _name_term_sql(TOP_NAME_SQL)
    + " or " + _name_term_sql(SECOND_NAME_SQL)
)

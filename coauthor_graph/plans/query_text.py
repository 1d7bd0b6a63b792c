"""Evaluating the service's raw search strings against the local paper table.

Landed pages record the search text as sent, for example
``ti:graph+AND+cat:stat.TH`` or ``au:%22daphne+koller%22``. One such string
can be turned into a ``Column`` predicate, and a few landed strings are evaluated
that way, in one scan. The terms of more strings become a table that is joined to
the words of the papers, so the papers are read as often for a million strings as
for a hundred. Both ways give the same rows.

Syntax: terms ``field:word`` or ``field:"some words"`` joined by ``AND``,
``OR`` and ``ANDNOT``, applied from left to right. Fields: ``ti`` title, ``au``
one byline name, ``cat`` category, ``all`` title or abstract. The bare word
``all`` matches every paper. Any other string is unsupported.
"""

from __future__ import annotations

import re
import unicodedata
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coauthor_graph.functions.text import search_norm
from coauthor_graph.operators.search import search_field
from coauthor_graph.session import ensure_checkpoint_dir

#: Up to this many distinct strings become predicates of one scan; more are joined.
STRINGS_PER_SCAN = 64

_STEP = re.compile(r' (AND|OR|ANDNOT) (?:(all)|(ti|au|all|cat):(?:"([^"]+)"|([^ "()]+)))(?= |\Z)')

PAPER_COLUMNS = ("seq", "title", "authors", "published", "entry_id")

#: The parts of a paper that each search field looks at.
PLACES = {"ti": ("title",), "all": ("title", "summary"), "au": ("name",), "cat": ("category",)}


def search_steps(text: str) -> list[dict[str, str | None]] | None:
    """The terms of a raw search string, each with the operator before it; None if it is unsupported.

    The term that matches every paper has no field.
    """
    rest, steps = " AND " + unquote_plus(text), []
    while rest:
        step = _STEP.match(rest)
        if step is None:
            return None
        operator, everything, field, phrase, word = step.groups()
        words = phrase or word
        if not everything and not any(unicodedata.category(c)[0] in "LN" for c in words):
            return None
        steps.append({"operator": operator, "field": field, "words": words})
        rest = rest[step.end():]
    return steps


def _combined(operator: Column, found: Column, term: Column) -> Column:
    return F.when(operator == "AND", found & term).when(operator == "OR", found | term).otherwise(found & ~term)


def search_predicate(text: str) -> Column | None:
    """The predicate of a raw search string; None if it is unsupported."""
    steps = search_steps(text)
    if steps is None:
        return None
    found = F.lit(True)
    for step in steps:
        term = search_field(step["field"], step["words"]) if step["field"] else F.lit(True)
        found = _combined(F.lit(step["operator"]), found, term)
    return found


def _holds(steps: str, found: Column) -> Column:
    """Whether a string holds for a paper in which the steps numbered in ``found`` do."""
    terms = F.transform(steps, lambda s, i: F.struct(s["operator"].alias("operator"), (s["field"].isNull() | F.array_contains(found, i)).alias("here")))
    return F.aggregate(terms, F.lit(True), lambda so_far, t: _combined(t["operator"], so_far, t["here"]))


def _few(pages: DataFrame) -> dict[str, Column | None] | None:
    """The distinct landed strings with their predicates; None if they are too many for one scan."""
    rows = pages.select("search_query").where("search_query is not null").distinct().limit(STRINGS_PER_SCAN + 1).collect()
    return {r[0]: search_predicate(r[0]) for r in rows} if len(rows) <= STRINGS_PER_SCAN else None


def _scanned_hits(papers: DataFrame, few: dict[str, Column | None]) -> DataFrame:
    """``search_query, hits`` of a few strings, counted in one scan; NULL for an unsupported one."""
    counts = [F.count_if(F.lit(False) if p is None else p).alias(f"n{i}") for i, p in enumerate(few.values())]
    found = papers.agg(*counts).first() if few else []
    rows = [(text, None if p is None else n) for (text, p), n in zip(few.items(), found)]
    return papers.sparkSession.createDataFrame(rows, "search_query string, hits bigint")


def _strings(pages: DataFrame) -> DataFrame:
    """The distinct landed strings: ``search_query, steps, open``.

    An open string holds for papers without any of its terms, such as ``all``.
    ``steps`` and ``open`` are NULL for an unsupported string.
    """
    kind = pa.list_(pa.struct([(name, pa.string()) for name in ("operator", "field", "words")]))
    parse = F.arrow_udf(lambda texts: pa.array(map(search_steps, texts.to_pylist()), kind),
                        "array<struct<operator string, field string, words string>>")
    parsed = pages.select("search_query").where("search_query is not null").distinct().withColumn("steps", parse("search_query"))
    return parsed.withColumn("open", F.when(F.col("steps").isNotNull(), _holds("steps", F.array().cast("array<int>"))))


def _with_key(papers: DataFrame) -> DataFrame:
    """Add ``paper_key``, the digest of all that a search looks at; equal papers share it."""
    return papers.withColumn("paper_key", F.md5(F.to_json(F.struct("title", "summary", "authors", "categories"))))


def _texts(papers: DataFrame) -> DataFrame:
    """The searchable texts of all papers in normal form: ``paper_key, place, text``."""
    def part(place: str, text: Column) -> Column:
        return F.struct(F.lit(place).alias("place"), text.alias("text"))

    def parts(place: str, column: str, form) -> Column:
        return F.transform(F.coalesce(column, F.array().cast("array<string>")), lambda text: part(place, form(text)))

    single = F.array(part("title", search_norm("title")), part("summary", search_norm("summary")))
    every = F.concat(single, parts("name", "authors", search_norm), parts("category", "categories", lambda text: text))
    return _with_key(papers).select("paper_key", F.inline(every)).where("text is not null")


def _exceptions(papers: DataFrame, strings: DataFrame) -> DataFrame:
    """``search_query, open, paper_key``: the papers that an open string leaves out and those that any other one finds.

    A term meets the papers by its longest word. Only where that occurs is a
    phrase compared with the text.
    """
    exact = F.col("field") == "cat"
    places = F.create_map(*[c for field, names in PLACES.items() for c in (F.lit(field), F.array(*map(F.lit, names)))])
    longest = F.array_max(F.transform(F.split(F.trim("term"), " "), lambda w: F.struct(F.length(w), w.alias("word"))))["word"]
    uses = (strings.select("search_query", "open", "steps", F.posexplode("steps").alias("step", "s"))
            .select("search_query", "open", "steps", "step", "s.field", "s.words").where("field is not null")
            .withColumn("term", F.when(exact, F.col("words")).otherwise(F.concat(F.lit(" "), F.trim(search_norm("words")), F.lit(" ")))))
    terms = (uses.select("field", "term").distinct()
             .select("field", "term", F.when(exact, F.col("term")).otherwise(longest).alias("word"), F.explode(places[F.col("field")]).alias("place")))

    texts = _texts(papers)
    words = F.when(F.col("place") == "category", F.array("text")).otherwise(F.array_distinct(F.split(F.trim("text"), " ")))
    near = (texts.select("paper_key", "place", F.explode(words).alias("word")).join(terms, ["place", "word"])
            .select("paper_key", "place", "field", "term").distinct())
    phrase = (F.col("field") != "cat") & F.trim("term").contains(" ")
    met = near.where(phrase).join(texts, ["paper_key", "place"]).where(F.col("text").contains(F.col("term")))
    found = near.where(~phrase).select("paper_key", "field", "term").union(met.select("paper_key", "field", "term")).distinct()
    return (found.join(uses, ["field", "term"]).groupBy("search_query", "open", "steps", "paper_key")
            .agg(F.collect_set("step").alias("found")).where(_holds("steps", F.col("found")) != F.col("open"))
            .select("search_query", "open", "paper_key"))


def _hits(papers: DataFrame, strings: DataFrame, exceptions: DataFrame) -> DataFrame:
    """``search_query, hits``: the number of papers that each string finds; NULL for an unsupported one."""
    copies = _with_key(papers).groupBy("paper_key").agg(F.count(F.lit(1)).alias("copies"))
    counted = exceptions.join(copies, "paper_key").groupBy("search_query").agg(F.sum("copies").alias("n"))
    n = F.coalesce("n", F.lit(0))
    return strings.join(counted, "search_query", "left").select(
        "search_query", F.when(F.col("open"), F.lit(papers.count()) - n).when(~F.col("open"), n).cast("bigint").alias("hits"))


def search_string_papers(papers: DataFrame, pages: DataFrame) -> DataFrame:
    """The papers that each landed search string finds: ``search_query, status`` and the paper's columns.

    ``status`` is ``hit``; a search string without papers has one row with
    ``no_hits`` or ``unsupported`` and no paper.
    """
    few = _few(pages)
    if few is None:
        ensure_checkpoint_dir(papers.sparkSession)
        strings = _strings(pages).checkpoint()
        exceptions = _exceptions(papers, strings).checkpoint()
        counted = _hits(papers, strings, exceptions)
        keyed = _with_key(papers).select("paper_key", *PAPER_COLUMNS)
        named = keyed.join(exceptions.where("not open"), "paper_key")
        # An open string finds nearly all papers, so pairing it with each of them is hardly larger than its result.
        others = keyed.crossJoin(strings.where("open").select("search_query")).join(exceptions, ["search_query", "paper_key"], "left_anti")
        found = named.select("search_query", *PAPER_COLUMNS).unionByName(others.select("search_query", *PAPER_COLUMNS))
    else:
        counted = _scanned_hits(papers, few)
        matching = [F.when(p, F.lit(text)) for text, p in few.items() if p is not None]
        names = F.array_compact(F.array(*matching)) if matching else F.array().cast("array<string>")
        found = papers.select(F.explode(names).alias("search_query"), *PAPER_COLUMNS)
    status = F.when(F.col("hits").isNull(), "unsupported").otherwise("no_hits")
    without = counted.where("coalesce(hits, 0) = 0").select("search_query", status.alias("status"))
    hits = found.select("search_query", F.lit("hit").alias("status"), *PAPER_COLUMNS)
    return hits.unionByName(without, allowMissingColumns=True)

"""URL filter in SQL functions: fixed rules, and path templates learnt from what the rules decide.

The paths of each host form a tree of segments. Segments that vary (those with
a digit, and all children of a node with many rare ones) become wildcards, so
that pages of one kind share a template. The urls that a rule decides label the
templates. Branches of a host (by first segment) are merged if the forms of all
their urls are too alike to tell them apart; labelled or not, they then share
their labels. A template is blocked if the smoothed share of blocked urls is high
enough: that of its own labels, drawn towards that of its merged branches, and
this towards that of the same template on all hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coauthor_graph.llm.tables import unused_name
from coauthor_graph.session import ensure_checkpoint_dir

#: (host, path prefix, verdict); a host stands for its subdomains too.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: A node's children are one wildcard if there are this many and each has fewer urls than this on average.
MANY_CHILDREN, RARE_CHILD = 20, 3
#: Urls that the wider estimate counts for, the share from which a template is blocked, and standard errors that set branches apart.
PRIOR, BLOCK_FROM, APART = 4.0, 0.9, 2.0
#: Segments of a path that a template tells apart; all that follow are one wildcard.
DEPTH = 32

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first ``://`` and the next ``/ ? #``, in lower case, and the path after it; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, "(?s)^.*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def rule_for(host: Column, path: Column, rules: tuple = RULES) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for h, p, v in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == h) | host.endswith("." + h)) & path.startswith(p)
        name, verdict = F.when(fits, h + p).otherwise(name), F.when(fits, v).otherwise(verdict)
    return name, verdict


def learn_templates(urls: DataFrame) -> DataFrame:
    """From ``host, shape, verdict`` (null if no rule decides): ``host, shape, template, blocked_share``."""
    ensure_checkpoint_dir(urls.sparkSession)
    shapes = (urls.groupBy("host", "shape").agg(F.count(F.lit(1)).alias("n"), F.count("verdict").alias("labelled"),
                                                F.count(F.when(F.col("verdict") == "block", 1)).alias("blocked")).checkpoint())
    # One row for each node of the trees, named by the hash of the path that leads to it.
    split = F.split("shape", "/")
    chain = F.aggregate(split, F.array(F.lit(0).cast("bigint")),
                        lambda seen, s: F.concat(seen, F.array(F.xxhash64(F.element_at(seen, -1), s))))
    steps = shapes.select("host", "shape", "n", F.posexplode(F.arrays_zip(split.alias("segment"), F.slice(chain, 1, F.size(split)).alias("parent"))).alias("i", "s")
                          ).select("host", "shape", "n", "i", "s.segment", "s.parent")
    crowded = (steps.groupBy("host", "parent", "segment").agg(F.sum("n").alias("n"))
               .groupBy("host", "parent").agg(F.count(F.lit(1)).alias("children"), F.sum("n").alias("n"))
               .where((F.col("children") >= MANY_CHILDREN) & (F.col("n") < RARE_CHILD * F.col("children")))
               .select("host", "parent", F.lit("*").alias("wild")).checkpoint())
    templates = (steps.join(crowded, ["host", "parent"], "left")
                 .groupBy("host", "shape").agg(F.array_sort(F.collect_list(F.struct("i", F.coalesce("wild", "segment").alias("segment")))).alias("path"))
                 .select("host", "shape", F.array_join(F.col("path.segment"), "/").alias("template")))
    known = shapes.join(templates, ["host", "shape"]).checkpoint()

    counts = known.groupBy("host", "template").agg(*(F.sum(c).alias(c) for c in ("n", "labelled", "blocked")))
    # The form of a url within its branch: its depth, wildcards and ending, without its words.
    within = F.regexp_replace("template", "^/?[^/]*+", "")
    counts = counts.select("*", F.substring_index(F.ltrim("template", F.lit("/")), "/", 1).alias("branch"),
                           F.regexp_replace(within, "[^/.*]++", "w").alias("form")).checkpoint()
    forms = counts.groupBy("host", "branch", "form").agg(F.sum("n").alias("n")).checkpoint()
    usual = forms.groupBy("host", "form").agg(F.sum("n").alias("usual"))
    hosts = usual.groupBy("host").agg(F.sum("usual").alias("urls"), (F.count(F.lit(1)) - 1).alias("free"))
    # Chi-squared against the host's forms; those that a branch lacks need no row of their own.
    surprise = F.sum(F.col("n") * F.col("n") / F.col("usual")) * F.first("urls") / F.sum("n") - F.sum("n")
    alike = surprise <= F.first("free") + APART * F.sqrt(2 * F.first("free")) + 1e-6
    branches = forms.join(usual, ["host", "form"]).join(hosts, "host").groupBy("host", "branch").agg(alike.alias("alike"))
    group = F.when(F.col("alike"), F.lit(None)).otherwise(F.col("branch"))
    placed = counts.join(branches, ["host", "branch"]).withColumn("group", F.coalesce(F.concat(F.lit("/"), group), F.lit(""))).checkpoint()
    merged = placed.groupBy("host", "group").agg(F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    # One without labels anywhere is as likely good as bad.
    anywhere = counts.groupBy("template").agg(
        ((F.sum("blocked") + PRIOR / 2) / (F.sum("labelled") + PRIOR)).alias("anywhere")).checkpoint()
    wider = (F.col("all_blocked") + PRIOR * F.col("anywhere")) / (F.col("all_labelled") + PRIOR)
    shares = placed.join(merged, ["host", "group"]).join(anywhere, "template").select(
        "host", "template", ((F.col("blocked") + PRIOR * wider) / (F.col("labelled") + PRIOR)).alias("blocked_share"))
    return known.select("host", "shape", "template").join(shares, ["host", "template"]).checkpoint()


def judge(pages: DataFrame, url: str = "url", rules: tuple = RULES) -> DataFrame:
    """Add ``host, path, rule, verdict, template, blocked_share`` to every row.

    ``verdict`` is that of the longest fitting rule, else ``block`` or
    ``allow`` by the template. Null urls, and texts without ``://``, have an
    empty host and path and are judged like any other. Columns with the names
    above are replaced, all others stay.
    """
    host, path = host_and_path(F.col(url))
    read = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict", "template", "blocked_share")
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    # A segment with a digit is a number, date or key: a wildcard from the start, but for its ending.
    # Matches begin where a segment or its ending does, so that each character is looked at once.
    shape = F.regexp_replace(F.rtrim(F.col("path"), F.lit("/")), "(?<![^/.])[^/.0-9]*+[0-9][^/.]*+", "*")
    top = F.substring_index(shape, "/", DEPTH)
    shape = F.when(top == shape, shape).otherwise(F.concat(top, F.lit("/*")))
    key = unused_name(read, "shape")
    read = read.withColumns({"rule": rule, "verdict": verdict, key: shape})
    learnt = learn_templates(read.select("host", F.col(key).alias("shape"), "verdict")).withColumnRenamed("shape", key)
    by_template = F.when(F.col("blocked_share") >= BLOCK_FROM, "block").otherwise("allow")
    return read.join(learnt, ["host", key]).withColumn("verdict", F.coalesce("verdict", by_template)).drop(key)

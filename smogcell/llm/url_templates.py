"""Accept or reject web addresses by rules, and beyond them by templates learnt per host.

Each host's paths form a tree of segments. Segments that vary become wildcards: digits at
once, words where a place in the tree has many different ones that are each rare. Templates
that hold labelled pages then carry a share of bad ones. Branches of one parent whose shares do
not differ by more than chance are merged and judged together, and so are their siblings without
labels; a template is rejected if its share, smoothed towards that of all labelled pages, is high.

All counting works on distinct paths with their totals, and in steps that Spark can sum before it shuffles:
a host may hold a large part of all pages, and any number of different paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcell.session import cut_lineage, table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Verdict and rule: a host with all its subdomains, and the start of the path.
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))
#: A place varies if it has at least so many segments, seen fewer than so many times on average.
MANY, RARE = 20, 5
#: Weight of the overall share of bad pages, in pages, and the share from which a template is rejected.
PRIOR_PAGES, REJECT = 5, 0.5


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z as a-z; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``verdict`` and ``rule``; null if none does. For short lists."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start),
                           F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<verdict:string,rule:string>"))


def _shape(path: Column) -> Column:
    """A path's segments with digits as wildcards."""
    return F.transform(F.array_remove(F.split(path, "/"), ""), lambda s: F.regexp_replace(s, "[0-9]+", "*"))


def _varied_depths(shapes: DataFrame) -> list[int]:
    """The depths at which some host has many different segments; at no other can a place vary."""
    segments = shapes.select("host", F.posexplode("shape").alias("depth", "segment")).distinct()
    found = segments.groupBy("host", "depth").count().where(f"count >= {MANY}").select("depth").distinct()
    return sorted(row.depth for row in found.collect())


def _generalise(shapes: DataFrame, depth: int) -> DataFrame:
    """``shapes`` with a wildcard for the templates' segments at one depth, where these vary.

    Segments are counted before their places are, so no task ever holds all segments of a place.
    """
    before, here = F.slice("template", 1, depth), F.get("template", F.lit(depth))
    places = (shapes.where(here.isNotNull()).groupBy("host", before.alias("before"), here.alias("segment")).agg(F.sum("pages").alias("pages"))
              .groupBy("host", "before").agg(F.count("*").alias("n"), F.sum("pages").alias("pages"))
              .where(f"n >= {MANY} and pages < {RARE} * n").select("host", "before", F.lit(True).alias("varied")))
    wildcard = F.concat("before", F.array(F.lit("*")), F.slice("template", depth + 2, F.size("template")))
    return (shapes.withColumn("before", before).join(places, ["host", "before"], "left")
            .withColumn("template", F.when(F.col("varied") & here.isNotNull(), wildcard).otherwise(F.col("template"))).drop("before", "varied"))


def judge_templates(pages: DataFrame) -> DataFrame:
    """``host``, ``shape``, ``template``, ``pages``, ``labelled``, ``bad_share`` and ``reject`` per distinct shape.

    ``pages`` has ``host``, ``shape`` and ``bad`` (1, 0, or null where no label is known).
    """
    shapes = cut_lineage(pages.groupBy("host", "shape").agg(F.count("*").alias("pages"), F.count("bad").alias("labelled"), F.sum("bad").alias("bad"))
                         .fillna(0, ["bad"]).withColumn("template", F.col("shape")))
    for depth in _varied_depths(shapes):
        shapes = cut_lineage(_generalise(shapes, depth))  # each depth reads the one before twice
    # A branch is merged with its siblings unless its share of bad pages stands out from theirs.
    place = ["host", "depth", "parent"]
    branches = (shapes.groupBy("host", "template").agg(F.sum("labelled").alias("n"), F.sum("bad").alias("b")).withColumn("depth", F.size("template"))
                .withColumn("parent", F.expr("slice(template, 1, greatest(depth - 1, 0))")))
    siblings = branches.where("n > 0").groupBy(place).agg(F.sum("n").alias("all_n"), F.sum("b").alias("all_b"))
    overall = shapes.agg(F.expr("coalesce(sum(bad) / nullif(sum(labelled), 0), 0)")).first()[0]
    alike = F.expr("n > 0 and abs(b / greatest(n, 1) - all_b / all_n) <= 2 * sqrt(all_b / all_n * (1 - all_b / all_n) / greatest(n, 1))")
    branches = cut_lineage(branches.join(siblings, place, "left").withColumn("alike", F.coalesce(alike, F.lit(False))))
    merged = branches.where("alike").groupBy(place).agg(F.sum("n").alias("like_n"), F.sum("b").alias("like_b"), F.count("*").alias("likes"))
    # Only two branches or more that agree say something about a sibling without labels; one that nothing is known of is not rejected.
    shared = F.expr("alike or (n = 0 and coalesce(likes, 0) > 1)")
    n, b = F.when(shared, F.col("like_n")).otherwise(F.col("n")), F.when(shared, F.col("like_b")).otherwise(F.col("b"))
    share = (b + PRIOR_PAGES * overall) / (n + PRIOR_PAGES)
    judged = branches.join(merged, place, "left").select("host", "template", share.alias("bad_share"), ((n > 0) & (share >= REJECT)).alias("reject"))
    return shapes.join(judged, ["host", "template"]).select("host", "shape", "template", "pages", "labelled", "bad_share", "reject")


def filter_urls(pages: DataFrame, labels: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, url: str = "url",
                page_id: str = "page_id") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``template``.

    ``labels`` has ``page_id`` and ``bad``, 1 or 0, for pages that were judged by hand; other
    values, nulls and repeats of a page (the worst label counts) are put up with. The longest
    rule that fits decides; without one the page's template does. A null address, or one
    without ``://``, has an empty host and path, fits no rule, and is judged with all its kind.
    Rows that repeat an id all stay. Without labels every template is allowed.
    """
    at = F.col(f"`{url}`")
    rows = pages.select(F.col(f"`{page_id}`").cast("long").alias("page_id"), host(at).alias("host"), path(at).alias("path"))
    rows = rows.withColumns({"shape": _shape(F.col("path")), "found": matching_rule(F.col("host"), F.col("path"), rules)})
    known = labels.where("bad in (0, 1)").groupBy(F.col("page_id").cast("long").alias("page_id")).agg(F.max("bad").alias("bad"))
    judged = judge_templates(rows.join(known, "page_id", "left")).select("host", "shape", "template", "reject")
    return rows.join(judged, ["host", "shape"], "left").select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.when(F.col("reject"), "block").otherwise("allow")).alias("verdict"),
        F.concat("host", F.lit("/"), F.array_join("template", "/")).alias("template"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep by their address. A page counts as bad if the document it shows, the
    last number in its path, is labelled as poor or toxic."""
    pages = spark.read.parquet(table_path(folder, "pages")).select("page_id", "url")
    labels = spark.read.parquet(table_path(folder, "labels"))
    shown = pages.select("page_id", F.expr("try_cast(regexp_extract(url, '/([0-9]+)[^/0-9?#]*/?([?#].*)?$', 1) as bigint)").alias("doc_id"))
    bad = shown.join(labels, "doc_id").select("page_id", F.expr("int(quality = 0 or toxic = 1)").alias("bad"))
    return filter_urls(pages, bad)

"""Allow and block lists for URLs, extended to unlisted ones by templates of their paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nodepulse.llm.arrays import stored

COMMON = 0.1  # of a host's pages at a place of their paths: values in fewer vary, such as ids and names
PRIOR = 2.0  # allowed pages that every template is credited with
BLOCKED = 0.8  # the least share of blocked pages among the labelled ones of a template that is rejected
PARTS = 64  # by which the segments of a place are first compared, so that a large host has many tasks
LABELLED = 0.25  # the least share of labelled pages by which a template can be judged


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for a null or without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*(/[^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules (host and path prefix) that fits the host, or a domain above it, and the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + prefix)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def path_templates(paths: DataFrame) -> DataFrame:
    """Add ``parent`` and ``template``, lists of segments, to rows of ``host``, ``path``, ``n`` (pages) and ``bad``.

    A segment is kept if it is common at its place in the host's paths.  The others, such as ids
    and titles, become one wildcard, whatever the labels of their pages.
    """
    segments = F.posexplode(F.split(F.btrim("path", F.lit("/")), "/")).alias("place", "segment")
    parts = paths.select("host", "path", "n", "bad", segments)
    keys = ["host", "place", "segment"]
    counts = parts.groupBy(*keys).agg(F.sum("n").alias("n"))
    places = counts.groupBy("host", "place").agg(F.sum("n").alias("all"))
    # What is common at a place is so in its part of the segments too, which leaves few to compare with the whole place.
    part = Window.partitionBy("host", "place", F.pmod(F.xxhash64("segment"), F.lit(PARTS)))
    likely = counts.withColumn("near", F.sum("n").over(part)).where(F.col("n") >= COMMON * F.col("near"))
    common = likely.join(places, ["host", "place"]).where(F.col("n") >= COMMON * F.col("all"))  # 1 / COMMON for a place at most
    common = stored(common.select(*keys, F.lit(True).alias("kept")), "segments")
    name = F.when(F.col("kept"), F.col("segment")).otherwise("/*")  # no segment has a slash
    named = parts.join(common, keys, "left").select("host", "path", "n", "bad", F.struct("place", name.alias("name")).alias("part"))
    whole = named.groupBy("host", "path", "n", "bad").agg(F.sort_array(F.collect_list("part"))["name"].alias("template"))
    return whole.withColumn("parent", F.slice("template", F.lit(1), F.size("template") - 1))


def similar(p: Column, q: Column, n: Column) -> Column:
    """Whether a share of ``p`` in ``n`` pages is within two standard errors of ``q``."""
    return F.abs(p - q) <= 2 * F.sqrt(q * (1 - q) / n)


def template_verdicts(paths: DataFrame) -> DataFrame:
    """For each ``host``, ``parent`` and ``template`` whether its pages are ``rejected``.

    ``bad`` is true or false for paths with labelled pages and null for others.  Branches of a node
    whose shares of labelled and of bad pages are both like those of the node are judged
    together, the others each by itself.
    """
    keys = ["host", "parent"]
    sums = [F.sum(x).alias(x) for x in ("n", "labelled", "bad")]
    labelled, bad = (F.sum(F.when(x, F.col("n")).otherwise(0)) for x in (F.col("bad").isNotNull(), F.col("bad")))
    one = paths.groupBy(*keys, "template").agg(F.sum("n").alias("n"), labelled.alias("labelled"), bad.alias("bad"))
    whole = one.groupBy(*keys).agg(*(F.sum(x).alias(f"all_{x}") for x in ("n", "labelled", "bad")))
    alike = similar(F.col("labelled") / F.col("n"), F.col("all_labelled") / F.col("all_n"), F.col("n"))
    alike = alike & similar(F.col("bad") / F.col("n"), F.col("all_bad") / F.col("all_n"), F.col("n"))
    one = one.join(whole, keys).withColumn("branch", F.when(alike, F.slice("template", 1, 0)).otherwise(F.col("template")))
    merged = one.groupBy(*keys, "branch").agg(*sums)
    rejected = (F.col("bad") / (F.col("labelled") + PRIOR) >= BLOCKED) & (F.col("labelled") >= LABELLED * F.col("n"))
    merged = merged.select(*keys, "branch", rejected.alias("rejected"))
    return one.select(*keys, "template", "branch").join(merged, [*keys, "branch"]).drop("branch")


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Judge every ``url``: by the longest rule that fits, else by its path's template on its host.

    ``rules`` maps a host and path prefix to ``allow`` or ``block``.  Pages that a rule
    decides are the labels by which templates are judged.  Columns: ``page_id``,
    ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.  A null url or one
    without ``://`` has empty parts; repeated rows stay; other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruled = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(ruled)
    rows = rows.withColumn("ruled", ruled)
    paths = rows.groupBy("host", "path", (F.col("ruled") == "block").alias("bad")).agg(F.count("*").alias("n"))
    paths = stored(path_templates(paths), "templates")
    unlisted = paths.where("bad IS NULL").join(template_verdicts(paths).where("rejected"), ["host", "parent", "template"])
    judged = rows.join(unlisted.select("host", "path", "rejected"), ["host", "path"], "left")
    other = F.when(F.col("rejected"), F.lit("block")).otherwise(F.lit("allow"))
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", other).alias("verdict"))

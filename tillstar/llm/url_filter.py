"""Verdicts on URLs: by rules on hosts and paths, else by templates learned from them.

The paths of a host form a tree in which variable segments (numbers, ids, rare ones)
become wildcards, so that thousands of pages share one template. Branches below the
same host that lead to the same mix of pages are merged. The pages that a rule judges
are the labelled examples: a template of which most pages are known to be bad is
rejected, and so are its pages that no rule speaks of.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.sql_words import broadcast_if_small
from tillstar.session import ensure_checkpoint_dir
from tillstar.sources.tables import read_table

#: Host and path prefix with the verdict on all pages below, also of subdomains.
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]
#: A template counts as so many further pages of unknown kind.
SMOOTHING = 10
#: Smoothed share of good pages below which a template is rejected.
LEAST_PURITY = 0.25
#: Largest chi-squared distance per degree of freedom at which branches are merged.
SIMILAR = 3.0


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to /, ?, # or the end, A-Z lower-cased; empty without it."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ?, # or the end; empty for a URL without ``://``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits; NULL if none does. A rule fits
    its host and all subdomains. Of two equally long rules the one of the longer host wins."""
    order = sorted(rules, key=lambda r: (-len(r[0] + r[1]), -len(r[0]), r))
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p), F.struct(
        F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))) for h, p, verdict in order]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def template(path: Column) -> Column:
    """The path with a wildcard for each segment that holds a digit or is long; an
    ending such as .html stays."""
    segments = F.regexp_replace(path, r"(?<=/)[^/]*\d[^/.]*", "*")
    return F.regexp_replace(segments, "(?<=/)[^/.]{40,}", "*")


def path_templates(pages: DataFrame) -> DataFrame:
    """(host, template, purity) from pages with host, template and verdict (or NULL), for all
    templates that may be rejected and have pages without a verdict.

    All work after the first count is on templates, not pages. The tree of a host is
    walked from the top, one segment at a time, and each level starts below the branches
    that the one before has merged. A path that is alone below its parent needs no
    further level, nor do paths below a parent with too few bad pages to reject anything. Pages without a verdict count as half good, so that rejection takes
    more bad pages than others.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    tree = pages.groupBy("host", "template").agg(
        F.count("*").alias("n"), F.count_if(F.col("verdict") == "allow").alias("good"),
        F.count_if(F.col("verdict") == "block").alias("bad")).withColumns(
        {"parent": F.lit(""), "left": F.col("template")}).checkpoint()
    done = tree.where("left = ''")
    while not (tree := _undecided(tree.where("left != ''"))).isEmpty():
        tree = _merge_branches(tree).checkpoint()
        done = done.unionByName(tree.where("left = ''"))
    whole = done.groupBy("host", "parent").agg(
        F.sum("n").alias("all_n"), F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
    unknown = F.col("all_n") - F.col("all_good") - F.col("all_bad") + SMOOTHING
    purity = (F.col("all_good") + unknown / 2) / (F.col("all_n") + SMOOTHING)
    return done.join(whole.withColumn("purity", purity), ["host", "parent"]).select("host", "template", "purity")


def _undecided(tree: DataFrame) -> DataFrame:
    """``tree`` without the nodes of which no part can be rejected, even one of all their bad
    pages and no other, and those whose pages all have a verdict by a rule."""
    node = ["host", "parent"]
    enough = SMOOTHING * (0.5 / LEAST_PURITY - 1)
    open_nodes = tree.groupBy(node).agg(*(F.sum(c).alias(c) for c in ("n", "good", "bad"))).where(
        (F.col("bad") > enough) & (F.col("n") > F.col("good") + F.col("bad")))
    return tree.join(open_nodes.select(node), node, "left_semi").checkpoint()


def _merge_branches(tree: DataFrame) -> DataFrame:
    """``tree`` with the next segment of ``left`` moved to ``parent``, as a wildcard if it is variable.

    A segment with under 1 % of the pages below its parent is variable. So are those whose
    pages, by the rest of their path and by verdict where both have one, spread as
    those of the parent as a whole do (chi-squared test). Rare rests count as one.
    """
    node = ["host", "parent"]
    branch = F.regexp_extract("left", "^/[^/]*", 0)
    tree = tree.withColumn("branch", branch).withColumn("rest", F.expr("substring(left, length(branch) + 1)"))
    sums = [F.sum(c).alias(f"node_{c}") for c in ("n", "good", "bad")]
    nodes = tree.groupBy(node).agg(*sums, F.count("*").alias("templates")).checkpoint()
    shared = broadcast_if_small(nodes.where("templates > 1"))
    often = F.col("n") >= 0.01 * F.col("node_n")
    # At most a hundred branches and rests of a node are frequent, however many pages it has.
    branches = tree.groupBy(*node, "branch").agg(*(F.sum(c).alias(c) for c in ("n", "good", "bad"))).join(
        shared, node).where(often).withColumnsRenamed({c: f"branch_{c}" for c in ("n", "good", "bad")})
    rests = tree.groupBy(*node, "rest").agg(F.sum("n").alias("n"), F.count("*").alias("holders")).join(
        shared, node).where(often & (F.col("holders") > 1)).select(*node, "rest", F.col("n").alias("rest_n")).checkpoint()
    pooled = rests.groupBy(node).agg(F.sum("rest_n").alias("frequent_n"))
    cells = tree.join(broadcast_if_small(rests), [*node, "rest"], "left").groupBy(
        *node, "branch", F.when(F.col("rest_n").isNotNull(), F.col("rest")).alias("rest")).agg(
        F.sum("n").alias("n"), F.max("rest_n").alias("rest_n")).join(broadcast_if_small(branches), [*node, "branch"]).join(
        broadcast_if_small(pooled), node, "left")
    rest_n = F.coalesce("rest_n", F.col("node_n") - F.coalesce("frequent_n", F.lit(0)))
    expected = F.col("branch_n") * rest_n / F.col("node_n")
    judged = F.col("branch_good") + F.col("branch_bad")
    expected_bad = judged * F.try_divide("node_bad", F.col("node_good") + F.col("node_bad"))
    expected_good = judged - expected_bad
    by_verdict = sum(F.coalesce(F.try_divide((F.col(x) - e) ** 2, e), F.lit(0.0))
                     for x, e in (("branch_bad", expected_bad), ("branch_good", expected_good)))
    own = cells.groupBy(*node, "branch").agg(
        (F.sum((F.col("n") - expected) ** 2 / expected) / F.count("*")).alias("distance"),
        F.max(by_verdict).alias("by_verdict")).where((F.col("distance") > SIMILAR) | (F.col("by_verdict") > SIMILAR)).select(
        *node, "branch", F.lit(True).alias("own"))
    alone = F.col("templates").isNull()
    return tree.join(shared.select(*node, "templates"), node, "left").join(
        broadcast_if_small(own), [*node, "branch"], "left").select(
        "host", "template", "n", "good", "bad",
        F.concat("parent", F.when(alone, F.col("left")).when(F.col("own"), F.col("branch")).otherwise("/*")).alias("parent"),
        F.when(alone, "").otherwise(F.col("rest")).alias("left"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Every row of ``pages`` as struct ``page`` with host, path, rule, verdict and template.

    verdict is that of the longest fitting rule, else block if the purity of the
    page's template is below LEAST_PURITY, else allow. A NULL url, or one without
    ``://``, has an empty host and path and counts as a template of its own.
    """
    parts = pages.select(F.struct("*").alias("page")).withColumns(
        {"host": F.coalesce(host_of(F.col("page.url")), F.lit("")), "path": F.coalesce(path_of(F.col("page.url")), F.lit(""))})
    found = parts.withColumns({"template": template(F.col("path")), "found": matching_rule(F.col("host"), F.col("path"), rules)})
    templates = path_templates(found.select("host", "template", "found.verdict")).where(F.col("purity") < LEAST_PURITY)
    return found.join(broadcast_if_small(templates), ["host", "template"], "left").select(
        "page", "host", "path", "found.rule", F.coalesce("found.verdict", F.when(
            F.col("purity").isNotNull(), "block").otherwise("allow")).alias("verdict"), "template")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url")).select(
        "page.page_id", "host", "path", "rule", "verdict", "template")

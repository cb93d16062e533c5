"""URL filters: host and path rules, and a tree of path templates for what no rule decides.

The paths of a host form a tree of segments. A segment that holds a digit, or
that few URLs of the host have at that depth, is variable and becomes a
wildcard; equal results are one template. Labelled URLs give each template a
share of bad ones. Sibling templates, which differ in their last fixed segment
alone, are merged where their shares do not differ statistically. A template is
rejected if its smoothed share of bad labels, its purity, reaches a limit. What its
own labels leave open, the branches beside it decide, level by level from the host
down. Each of them counts once, however many URLs it has, so one bad branch alone
does not condemn the others.

Everything here runs on built-in functions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.native_text import bound
from podium.llm.staging import staged

#: URLs of a host that must share a segment at one depth for it to stay fixed.
MIN_SEGMENT_URLS = 5
#: Standard deviations up to which a branch counts as similar to its siblings.
SIMILAR = 2.0
#: The purity of a template is (bad + 2 x expected) / (labelled + 2); without any
#: labels on the host, 0.5 is expected.
MIN_PURITY = 0.8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (such as ``example.net/en/``) that fits, else NULL.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda x: (len(x), x)):
        site, slash, rest = rule.partition("/")
        fits = F.when(((host == site) | host.endswith(f".{site}")) & path.startswith(slash + rest),
                      F.lit(rule)).otherwise(fits)
    return fits


def path_templates(urls: DataFrame) -> DataFrame:
    """(host, path, template, parent) for distinct hosts and paths.

    ``parent`` is the template with its last fixed segment as a wildcard too.
    """
    parts = urls.select("host", "path", F.posexplode(F.split("path", "/")).alias("depth", "segment"))
    fixed = staged(parts.where(~F.col("segment").rlike("[0-9]")).groupBy("host", "depth", "segment")
                   .agg(F.count(F.lit(1)).alias("urls"))
                   .where((F.col("urls") >= MIN_SEGMENT_URLS) | (F.col("segment") == ""))
                   .select("host", "depth", "segment", F.lit(True).alias("fixed")), "fixed-segments")
    shown = F.when(F.col("fixed"), F.col("segment")).otherwise("*")
    steps = (parts.join(fixed, ["host", "depth", "segment"], "left")
             .groupBy("host", "path")
             .agg(F.sort_array(F.collect_list(F.struct("depth", shown.alias("shown"))))["shown"].alias("steps")))
    last = F.array_max(F.transform("steps", lambda s, k: F.when((s != "*") & (s != ""), k).otherwise(-1)))
    above = bound(last, lambda at: F.transform("steps", lambda s, k: F.when(k == at, "*").otherwise(s)))
    return steps.select("host", "path", F.array_join("steps", "/").alias("template"),
                        F.array_join(above, "/").alias("parent"))


def expected_purity(leaves: DataFrame) -> DataFrame:
    """(host, template, expected): the share of bad labels that the branches beside a template suggest.

    ``leaves`` has ``labelled`` and ``bad`` URLs per host and template. At each level
    the expected share becomes (bad branches + 2 x expected) / (branches + 2), over the
    labelled branches beside the template's own; a partly bad branch counts in part.
    """
    nodes = F.aggregate(F.split("template", "/"), F.array(F.lit(0).cast("long")), lambda found, step: F.concat(
        found, F.array(F.xxhash64(F.element_at(found, -1), step))))
    steps = (leaves.withColumn("nodes", nodes)
             .select("host", "template", "labelled", "bad", "nodes", F.posexplode("nodes").alias("level", "node"))
             .where("level > 0").withColumn("above", F.element_at("nodes", F.col("level"))).drop("nodes"))
    steps = staged(steps, "template-steps")
    branches = staged(steps.where("labelled > 0").groupBy("host", "above", "node")
                      .agg((F.sum("bad") / F.sum("labelled")).alias("share")), "labelled-branches")
    levels = staged(branches.groupBy("host", "above").agg(
        F.count("share").alias("branches"), F.sum("share").alias("shares")), "labelled-levels")
    beside = (steps.join(levels, ["host", "above"]).join(branches, ["host", "above", "node"], "left")
              .select("host", "template", F.struct(
                  "level", (F.col("branches") - F.col("share").isNotNull().cast("int")).alias("branches"),
                  (F.col("shares") - F.coalesce("share", F.lit(0.0))).alias("shares")).alias("beside")))
    return beside.groupBy("host", "template").agg(F.aggregate(
        F.sort_array(F.collect_list("beside")), F.lit(0.5),
        lambda expected, at: (at["shares"] + 2 * expected) / (at["branches"] + 2)).alias("expected"))


def template_verdicts(urls: DataFrame) -> DataFrame:
    """(host, path, template, purity) for rows of ``host``, ``path`` and ``bad``.

    ``bad`` is TRUE or FALSE for a labelled URL and NULL for others.
    """
    counted = staged(urls.groupBy("host", "path").agg(
        F.count("bad").alias("labelled"), F.count_if("bad").alias("bad")), "distinct-urls")
    placed = staged(path_templates(counted).join(counted, ["host", "path"]), "url-templates")
    leaves = placed.groupBy("host", "parent", "template").agg(
        F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    leaves = staged(leaves, "template-counts")
    pooled = staged(leaves.groupBy("host", "parent").agg(
        (F.sum("bad") / F.greatest(F.sum("labelled"), F.lit(1))).alias("rate")), "branch-rates")
    spread = F.sqrt(F.col("labelled") * F.col("rate") * (1 - F.col("rate")))
    similar = (F.col("labelled") > 0) & (
        F.abs(F.col("bad") - F.col("labelled") * F.col("rate")) <= SIMILAR * spread)
    merged = staged(leaves.join(pooled, ["host", "parent"])
                    .withColumn("branch", F.when(similar, F.col("parent")).otherwise(F.col("template")))
                    .withColumn("merged", similar), "merged-branches")
    counts = staged(merged.groupBy("host", "branch", "merged").agg(
        F.sum("bad").alias("all_bad"), F.sum("labelled").alias("all_labelled")), "branch-counts")
    expected = staged(expected_purity(leaves), "expected-purities")
    purity = (F.col("all_bad") + 2 * F.coalesce("expected", F.lit(0.5))) / (F.col("all_labelled") + 2)
    verdicts = staged(merged.join(counts, ["host", "branch", "merged"])
                      .join(expected, ["host", "template"], "left")
                      .select("host", "template", purity.alias("purity")), "template-purities")
    return placed.join(verdicts, ["host", "template"]).select("host", "path", "template", "purity")


def judge_urls(pages: DataFrame, block: Sequence[str], allow: Sequence[str],
               min_purity: float = MIN_PURITY) -> DataFrame:
    """(page_id, host, path, rule, verdict, template, purity) for every row of ``pages``.

    The longest fitting rule decides; it also labels the URL for the templates,
    which decide the others. A URL that is NULL or has no ``://`` has an empty
    host and path. Repeated rows stay repeated. Reads ``page_id`` and ``url``.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*block, *allow]))
    known = F.when(F.col("rule").isNotNull(), F.col("rule").isin(*block))
    judged = staged(template_verdicts(rows.select("host", "path", known.alias("bad"))), "url-verdicts")
    bad = F.coalesce(known, F.col("purity") >= min_purity)
    return rows.join(judged, ["host", "path"]).select(
        "page_id", "host", "path", "rule", F.when(bad, "block").otherwise("allow").alias("verdict"),
        "template", "purity")

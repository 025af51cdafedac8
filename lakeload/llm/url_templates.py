"""URL filtering by path templates learned per host.

Paths of a host form a tree of segments. Numbers and hex keys in segments become wildcards. Labelled
sibling branches whose share of unwanted pages does not differ significantly from that of all
siblings are merged, and so are branches without labels where there are many, but never with
labelled ones. What remains are templates, each judged by the smoothed share of its labelled pages
that are unwanted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.workspace import cut_lineage

#: Steps of a template for merged branches, with and without labels; no path holds a question mark.
ALIKE, UNLABELLED = "/?alike", "/?unlabelled"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``(verdict, host/path)`` rules that fits, as struct(rule, verdict); else NULL.

    A rule fits its host and all subdomains when the path starts with the rule's path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def segments_of(path: Column) -> Column:
    """All segments of the path, with runs of digits and long hex keys as ``*``."""
    fixed = F.regexp_replace(path, r"(?i)(?<=/)[0-9a-f-]{16,}(?=[/.]|$)|[0-9]+", "*")
    return F.split(F.ltrim(fixed, F.lit("/")), "/+")


def next_level(tree: DataFrame, max_branches: int, similar: float) -> DataFrame:
    """Take one more segment from ``left`` into each path's template, merging branches.

    A path that is alone in its template has nothing left to be merged with and takes all of them.
    """
    branch = F.get("left", F.lit(0))
    nodes = tree.groupBy("host", "template", branch.alias("branch")).agg(
        F.count("*").alias("b_paths"), F.sum("labelled").alias("b_labelled"), F.sum("bad").alias("b_bad")
    )
    family = Window.partitionBy("host", "template")
    share = F.try_divide(F.sum("b_bad").over(family), F.sum("b_labelled").over(family))
    own = F.try_divide(F.col("b_bad"), F.col("b_labelled"))
    error = F.sqrt(F.try_divide(F.greatest(share * (1 - share), F.lit(0.01)), F.col("b_labelled")))
    alike = F.col("branch").isNotNull() & F.coalesce(F.abs(own - share) <= similar * error, F.lit(False))
    unlabelled = F.col("branch").isNotNull() & (F.col("b_labelled") == 0)
    many = lambda chosen, most: chosen & (F.count(F.when(chosen, 1)).over(family) > most)
    nodes = nodes.select(
        F.col("host").alias("n_host"), F.col("template").alias("n_template"), F.col("branch").alias("n_branch"),
        (F.sum("b_paths").over(family) == 1).alias("alone"),
        F.when(F.col("branch").isNull(), "").when(many(alike, 1), ALIKE).when(many(unlabelled, max_branches), UNLABELLED)
        .otherwise(F.concat(F.lit("/"), "branch")).alias("step"),
    )
    same = (F.col("host") == F.col("n_host")) & (F.col("template") == F.col("n_template")) & branch.eqNullSafe(F.col("n_branch"))
    rest = F.array_join(F.transform("left", lambda s: F.concat(F.lit("/"), s)), "")
    return tree.join(nodes, same).select(
        "host", "segments", "labelled", "bad", F.concat("template", F.when(F.col("alone"), rest).otherwise(F.col("step"))).alias("template"),
        F.when(F.col("alone"), F.slice("left", 1, 0)).otherwise(F.slice("left", F.lit(2), F.size("left"))).alias("left"),
    )


def judge_templates(
    pages: DataFrame, *, max_branches: int = 64, prior: float = 4.0, similar: float = 2.0, reject_above: float = 0.5
) -> DataFrame:
    """Add ``template`` and ``rejected`` to each page, in place of columns of these names.

    ``pages`` needs ``host``, ``path`` and ``unwanted`` (boolean; NULL where unlabelled). The tree
    is built from counts per host and segments, never from single pages, and goes as deep as paths
    share templates. At each level, labelled siblings within ``similar`` standard errors of the
    parent's share are merged; more than ``max_branches`` siblings without labels are merged apart
    from those. A template is rejected when
    ``(unwanted + prior * reject_above / 2) / (labelled + prior) > reject_above``: a few unwanted
    pages do not condemn a template, and those without labels are kept. Pages with an empty host or
    path form templates of their own; where one is NULL, so are ``template`` and ``rejected``. No
    pages give no rows.
    """
    pages = pages.drop("template", "rejected")
    segments = segments_of(F.col("path"))
    tree = pages.where("host is not null and path is not null").groupBy("host", segments.alias("segments")).agg(
        F.count("unwanted").alias("labelled"), F.count(F.when(F.col("unwanted"), 1)).alias("bad")
    ).select("*", F.lit("").alias("template"), F.col("segments").alias("left"))
    tree = cut_lineage(next_level(tree, max_branches, similar))
    while not tree.where(F.size("left") > 0).isEmpty():
        tree = cut_lineage(next_level(tree, max_branches, similar))
    same = Window.partitionBy("host", "template")
    purity = (F.sum("bad").over(same) + prior * reject_above / 2) / (F.sum("labelled").over(same) + prior)
    judged = tree.select("host", "segments", F.struct("template", (purity > reject_above).alias("rejected")).alias("found")).alias("judged")
    joined = pages.alias("pages").join(
        judged, (F.col("pages.host") == F.col("judged.host")) & (segments_of(F.col("pages.path")) == F.col("judged.segments")), "left"
    )
    return joined.select("pages.*", "judged.found.template", "judged.found.rejected")

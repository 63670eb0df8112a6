"""URL filter: a tree of path templates per host, judged by the labels of their pages.

Paths are generalised (numbers and identifiers become wildcards) and counted as
templates. Sibling branches whose labelled pages look alike are merged into one
wildcard branch, and a template is rejected when too few of its labelled pages
are wanted. Only DataFrame functions are used; the tree is a table with a row per
host and template, so it is never held in one place.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.sources.scratch import reliable_checkpoint


class ListRule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str  # "allow" or "block"
    host: str
    path: str


# Branches without labels join a wildcard only where a position has this many values.
MIN_FANOUT = 10
# Standard errors by which a branch may differ from its siblings and still be merged.
MAX_DEVIATION = 2.0
# Smoothing: wanted and unwanted pages that every template is assumed to have.
ASSUMED_WANTED, ASSUMED_UNWANTED = 1.0, 1.0
MIN_PURITY = 0.5
# A page with fewer characters of text (about 50 words), or more of them in links, is unwanted.
MIN_TEXT_CHARS = 250
MAX_LINKED_SHARE = 0.5
# So is one where more of the words are lone signs, as between key words in a row.
MAX_SIGN_SHARE = 0.2

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str | Column) -> Column:
    """Text between the first "://" and the next "/", "?" or "#", A-Z lower-cased; else empty."""
    after = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(after, _UPPER, _LOWER), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host up to "?" or "#"; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def list_rule(host: Column, path: Column, rules: Sequence[ListRule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or NULL. For short rule lists."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):  # the last one stands outermost
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def lacks_content(html: str | Column) -> Column:
    """True for a page with very little text, mostly links or key words in a row; NULL where ``html`` is NULL."""
    shown = F.regexp_replace(html, r"(?is)<!--.*?(?:-->|\z)|<(script|style|title)\b.*?(?:</\1\s*>|\z)", " ")
    unlinked = F.regexp_replace(shown, r"(?is)<a(?=[\s/>]).*?(?:</a\s*>|(?=<a[\s/>])|\z)", " ")

    def chars(part: Column) -> Column:
        return F.length(F.regexp_replace(part, r"<[a-zA-Z/!?][^<>]*>|\s+", ""))
    words = F.regexp_replace(shown, r"<[a-zA-Z/!?][^<>]*>", " ")
    signs = F.regexp_count(words, F.lit(r"(?<!\S)[|/*#>\u2022\u00b7\u00bb](?!\S)"))
    return (chars(shown) < MIN_TEXT_CHARS) | (chars(unlinked) < (1 - MAX_LINKED_SHARE) * chars(shown)) | (
        signs > MAX_SIGN_SHARE * F.regexp_count(words, F.lit(r"\S+")))


def path_template(path: Column) -> Column:
    """Segments of a path with numbers and long identifiers replaced by wildcards."""
    general = F.regexp_replace(path, r"(?<=/)[0-9a-fA-F]{8}[0-9a-fA-F-]{8,}(?=/|$)", "{id}")
    general = F.regexp_replace(general, r"[0-9]+", "{n}")
    return F.split(F.regexp_replace(general, r"^/|/$", ""), "/")


def _forks(tree: DataFrame) -> list[int]:
    """The levels, deepest first, at which a branch of any host has siblings; only these can merge."""
    steps = tree.select("host", "template", F.posexplode("template").alias("above", "segment")).select(
        F.xxhash64("host", F.slice("template", F.lit(1), F.col("above"))).alias("parent"), "above",
        F.xxhash64("segment").alias("segment"))
    forks = steps.groupBy("parent", "above").agg(F.min("segment").alias("a"), F.max("segment").alias("b")).filter("a < b")
    return sorted((row.above + 1 for row in forks.select("above").distinct().collect()), reverse=True)


def _merge_level(tree: DataFrame, level: int) -> DataFrame:
    """Replaces the segment at ``level`` by "*" where the branches below one parent look alike.

    ``tree`` has (host, template, current, labelled, unwanted); ``current`` is what the
    template has been merged into so far.
    """
    here = tree.filter(F.size("current") >= level)
    family = F.transform("current", lambda s, i: F.when(i == level - 1, F.lit("*")).otherwise(s))
    branches = here.groupBy("host", family.alias("family"), F.get("current", F.lit(level - 1)).alias("segment")).agg(
        F.sum("labelled").alias("n"), F.sum("unwanted").alias("bad"))
    families = branches.groupBy("host", "family").agg(
        F.count(F.lit(1)).alias("fanout"), F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    rate = (F.col("all_bad") + ASSUMED_UNWANTED) / (F.col("all_n") + ASSUMED_WANTED + ASSUMED_UNWANTED)
    alike = F.abs(F.col("bad") - F.col("n") * rate) <= MAX_DEVIATION * F.sqrt(F.col("n") * rate * (1 - rate))
    merged = branches.join(families, ["host", "family"]).filter(F.col("fanout") > 1).filter(
        F.when(F.col("n") > 0, alike & (F.col("n") < F.col("all_n"))).otherwise(F.col("fanout") >= MIN_FANOUT))
    merged = merged.select(F.col("host").alias("_host"), F.col("family").alias("_family"),
                           F.col("segment").alias("_segment"))
    on = ((F.col("host") == F.col("_host")) & (family == F.col("_family"))
          & (F.get("current", F.lit(level - 1)) == F.col("_segment")))
    return tree.join(merged, on, "left").select(
        "host", "template", F.coalesce("_family", "current").alias("current"), "labelled", "unwanted")


def template_purity(pages: DataFrame) -> DataFrame:
    """(host, template, purity) from pages with (host, template, unwanted).

    ``unwanted`` is a page's label, or NULL. ``purity`` is the smoothed share of
    wanted pages among the labelled ones of the branch that the template was merged
    into. The table has a row per distinct template of a host.
    """
    tree = reliable_checkpoint(pages.groupBy("host", "template").agg(
        F.count("unwanted").alias("labelled"), F.count_if("unwanted").alias("unwanted")).select(
        "host", "template", F.col("template").alias("current"), "labelled", "unwanted"))
    for level in _forks(tree):
        tree = reliable_checkpoint(_merge_level(tree, level))
    purity = (F.sum("labelled") - F.sum("unwanted") + ASSUMED_WANTED) / (
        F.sum("labelled") + ASSUMED_WANTED + ASSUMED_UNWANTED)
    branches = tree.groupBy(F.col("host").alias("_host"), F.col("current").alias("_current")).agg(
        purity.alias("purity"))
    return tree.join(branches, (F.col("host") == F.col("_host")) & (F.col("current") == F.col("_current"))).select(
        "host", "template", "purity")


def filter_urls(pages: DataFrame, rules: Sequence[ListRule], unwanted_terms: Sequence[str] = (),
                id_col: str = "page_id", url_col: str = "url", html_col: str | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict, purity), one row per page.

    A page that a list rule fits has the rule's verdict. Any other page is blocked
    when its template's purity is under ``MIN_PURITY``. The labels behind the purity
    are the verdicts of the list rules; other pages are unwanted when the host has one
    of ``unwanted_terms``, and else labelled by whether their ``html_col`` lacks content.
    Without that column, or where it is NULL, they have no label. A URL that is NULL or has
    no "://" has an empty host and path and shares one template with others like it.
    Repeated rows are all judged; other columns are left out.
    """
    content = lacks_content(html_col) if html_col else F.lit(None).cast("boolean")
    parts = pages.select(F.col(id_col).alias("page_id"), url_host(url_col).alias("host"), url_path(url_col).alias("path"),
                         content.alias("empty"))
    listed = parts.withColumn("listed", list_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "template", path_template(F.col("path")))
    suspicious = F.lit(False)
    for term in unwanted_terms:
        suspicious = suspicious | F.col("host").contains(term)
    label = F.when(F.col("listed").isNotNull(), F.col("listed.verdict") == "block").when(
        suspicious, F.lit(True)).otherwise(F.col("empty"))
    purity = template_purity(listed.select("host", "template", label.alias("unwanted")))
    purity = purity.select(F.col("host").alias("_host"), F.col("template").alias("_template"), "purity")
    return listed.join(purity, (F.col("host") == F.col("_host")) & (F.col("template") == F.col("_template")),
                       "left").select(
        "page_id", "host", "path", F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", F.when(F.col("purity") < MIN_PURITY, "block").otherwise("allow")).alias("verdict"),
        "purity")

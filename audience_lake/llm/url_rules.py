"""URL filtering with decisions that follow redirects and canonical links.

Rules name a host and a path prefix and allow or block what lies below them; the longest rule
that fits a URL decides it. URLs without a rule inherit: pages joined by redirects or canonical
links, in any number of steps, form one component, found by distributed connected components.
A component with a blocked URL is blocked, unless a URL in it is explicitly allowed.
"""

from __future__ import annotations

import html
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from audience_lake.llm.graph import connected_components
from audience_lake.llm.storage import settle
from audience_lake.sources.tables import read_table

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Query parameters that servers drop when they redirect to the plain address.
_TRACKING = "(?:utm_[a-z]+|gclid|fbclid|ref)=[^&#]*"


def url_host(url: Column) -> Column:
    """Host with A-Z in lower case: what follows the first ``://`` up to ``/``, ``?``, ``#``; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Path up to ``?`` or ``#``; empty where the URL is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """Struct (``rule``, ``verdict``) of the longest rule that fits, null where none does.

    A rule fits its host and all subdomains where the path starts with the rule's. Of two rules
    with the same text, allow wins.
    """
    found = None
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[1] != "allow")):
        rule_host, _, rule_path = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + rule_host) & path.startswith("/" + rule_path)
        chosen = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, chosen) if found is None else found.when(fits, chosen)
    return found if found is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def plain_address(url: Column) -> Column:
    """The address servers redirect variants to: no scheme, ``www.``, fragment, tracking or closing slash."""
    query = F.regexp_extract(url, "(?s)^[^?#]*\\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, f"(?:^|&){_TRACKING}(?=&|$)", ""), "^&", "")
    page = F.regexp_replace(F.concat(F.regexp_replace(url_host(url), "^www\\.", ""), url_path(url)), "/$", "")
    return F.when(url.contains("://"), F.concat(page, F.when(query == "", "").otherwise(F.concat(F.lit("?"), query))))


def _complete(url: str, base: str, target: str) -> str | None:
    """Address that ``target`` means on the page ``url``; null where one of them is malformed."""
    try:
        return urljoin(urljoin(url, html.unescape(base)), html.unescape(target))
    except ValueError:
        return None


def page_links(pages: DataFrame) -> DataFrame:
    """(``url``, ``target``) of each canonical link and refresh redirect in the pages' markup.

    Character references are decoded, and relative targets completed by the page's ``base`` element and its URL.
    """
    tag = F.explode(F.regexp_extract_all("html", F.lit("(?is)<(?:link|meta)\\b[^>]*>"), F.lit(0)))
    tags = pages.where("url is not null and (html ilike '%canonical%' or html ilike '%refresh%')").select(
        "url", F.regexp_extract("html", "(?is)<base\\b[^>]*?\\bhref\\s*=\\s*[\"']?([^\"'\\s>]+)", 1).alias("base"), tag.alias("tag"))
    canonical = F.when(F.regexp_like("tag", F.lit("(?i)rel\\s*=\\s*[\"']?canonical")),
                       F.regexp_extract("tag", "(?i)href\\s*=\\s*[\"']?([^\"'\\s>]+)", 1))
    refresh = F.when(F.regexp_like("tag", F.lit("(?i)http-equiv\\s*=\\s*[\"']?refresh")),
                     F.regexp_extract("tag", "(?i)url\\s*=\\s*[\"']?([^\"'\\s>]+)", 1))
    found = tags.withColumn("target", F.coalesce(canonical, refresh)).where("target <> ''")
    return found.select("url", F.udf(_complete, StringType())("url", "base", "target").alias("target")).where("target like '%://%'")


def judge_urls(urls: DataFrame, links: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row of ``urls``.

    ``links`` holds redirects and canonical links as (``url``, ``target``). Addresses are nodes by
    a 64-bit hash. URLs that no rule and no component decides are allowed, null URLs too. Columns
    of these names in the input are replaced.
    """
    def node(url: Column) -> Column:
        return F.xxhash64(plain_address(url))

    def decided(frame: DataFrame) -> DataFrame:
        frame = frame.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
        return frame.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))

    judged = decided(urls.drop("host", "path", "rule", "verdict", "found", "node", "component")).withColumn(
        "node", F.when(F.col("url").contains("://"), node(F.col("url"))))
    edges = settle(links.select("url", "target"), "redirects")
    components = connected_components(edges.select(
        node(F.col("url")).alias("src"), node(F.col("target")).alias("dst")))
    known = judged.select("node", "found.verdict").unionAll(
        decided(edges.select(F.col("target").alias("url"))).select(node(F.col("url")), "found.verdict"))
    members = known.where("node is not null and verdict is not null").groupBy("node").agg(
        F.max(F.col("verdict") == "allow").alias("allowed")).join(components, "node", "left")
    inherited = members.groupBy(F.coalesce("component", "node").alias("component")).agg(
        F.max("allowed").alias("allowed"))
    # An address decides for its variants too, so addresses without links are components of one.
    by_node = inherited.join(components, "component", "left").select(
        F.coalesce("node", "component").alias("node"),
        F.when(F.col("allowed"), "allow").otherwise("block").alias("inherited"))
    return judged.join(by_node, "node", "left").select(
        *[c for c in judged.columns if c not in ("found", "node")], "found.rule",
        F.coalesce("found.verdict", "inherited", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule and verdict of every page's URL."""
    pages = read_table(spark, root, "pages")
    return judge_urls(pages.select("page_id", "url"), page_links(pages), RULES)\
        .select("page_id", "host", "path", "rule", "verdict", "url")

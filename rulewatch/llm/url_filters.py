"""Allow and block pages by URL rules, with decisions shared between addresses of one page.

Rules name a host and a path prefix. Pages that no rule covers follow their aliases:
addresses joined by redirects or canonical links form one component, and a block on any of
them holds for all, unless a rule explicitly allows one of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulewatch.llm.components import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = "(?s)^.*?://([^/?#]*)([^?#]*)(\\?[^#]*)?"
_CANONICAL = "(?is)<link\\b(?=[^>]*\\brel\\s*=\\s*[\"']?canonical\\b)[^>]*\\bhref\\s*=\\s*[\"']?([^\"'\\s>]+)"
_REFRESH = "(?is)<meta\\b(?=[^>]*\\bhttp-equiv\\s*=\\s*[\"']?refresh\\b)[^>]*\\burl\\s*=\\s*[\"']?([^\"'\\s>]+)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z as a-z; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def address_of(url: Column) -> Column:
    """A URL without scheme and fragment: what stays the same whichever way a page is asked for."""
    address = F.concat(host_of(url), path_of(url), F.coalesce(F.regexp_extract(url, _PARTS, 3), F.lit("")))
    return F.when(host_of(url) != "", address)


def _linked_address(link: Column, host: Column, path: Column) -> Column:
    """The address that a link on a page leads to; null without a link."""
    return (F.when(link == "", None)
            .when(link.contains("://"), address_of(link))
            .when(link.startswith("//"), address_of(F.concat(F.lit("http:"), link)))
            .when(link.startswith("/"), F.regexp_extract(F.concat(host, link), "^[^#]*", 0))
            .otherwise(F.regexp_extract(F.concat(host, F.regexp_replace(path, "[^/]*$", ""), link), "^[^#]*", 0)))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Edges ``a, b`` from a page's address to those of its canonical link and its refresh redirect."""
    url = F.col(url_col)
    links = F.array(*[_linked_address(F.regexp_extract(F.coalesce(F.col(html_col), F.lit("")), pattern, 1),
                                      host_of(url), path_of(url)) for pattern in (_CANONICAL, _REFRESH)])
    return pages.select(address_of(url).alias("a"), F.explode(links).alias("b")).where(
        "a is not null and b is not null and a != b")


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of each ``host, path``: adds ``rule`` and ``rule_verdict``.

    A rule fits its host and all subdomains if the path begins with the rule's. Of several,
    the one with the longest host wins, then the one with the longest path.
    """
    distinct = addresses.select("host", "path").distinct()
    labels = F.split("host", "\\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat_ws(
        ".", F.slice(labels, i, F.size(labels))))
    listed = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    return (distinct.withColumn("suffix", F.explode(suffixes))
            .join(listed, (F.col("suffix") == F.col("rule_host")) & F.col("path").startswith(F.col("rule_path")))
            .groupBy("host", "path").agg(F.max(F.struct(
                F.length("rule_host").alias("n_host"), F.length("rule_path").alias("n_path"),
                F.concat("rule_host", "rule_path").alias("rule"), "verdict")).alias("best"))
            .select("host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("rule_verdict")))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]] | DataFrame, redirects: DataFrame | None = None,
                id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Decide for every page whether its URL is allowed.

    ``rules`` holds ``(verdict, host, path)``, with the verdict ``allow`` or ``block``;
    ``redirects(from_url, to_url)`` adds redirects seen while crawling. Returns one row per
    input row: the id, ``host``, ``path``, ``rule`` (host and path of the winning rule, or null)
    and ``verdict``.

    A rule's verdict stands. A page without one is blocked if a rule blocks any of its aliases
    and none allows one of them; all others are allowed. A URL that is null or has no ``://``
    has an empty host and path and no aliases. An empty table gives an empty table.
    """
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(list(rules), "verdict string, host string, path string")
    url = F.col(url_col)
    parsed = pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"),
                          address_of(url).alias("address"))
    edges = page_links(pages, url_col, html_col)
    if redirects is not None:
        edges = edges.unionByName(redirects.select(address_of(F.col("from_url")).alias("a"),
                                                   address_of(F.col("to_url")).alias("b")))
    aliases = connected_components(edges)
    # Aliases that are not among the pages can be covered by a rule as well.
    as_url = F.concat(F.lit("http://"), F.col("node"))
    linked = aliases.withColumn("host", host_of(as_url)).withColumn("path", path_of(as_url))
    shared = (linked.join(match_rules(linked, rules), ["host", "path"]).groupBy("component")
              .agg(F.when(F.max(F.col("rule_verdict") == "allow"), "allow").otherwise("block").alias("alias_verdict")))
    by_address = aliases.join(shared, "component").select(F.col("node").alias("address"), "alias_verdict")
    return (parsed.join(match_rules(parsed, rules), ["host", "path"], "left").join(by_address, "address", "left")
            .select(F.col("id").alias(id_col), "host", "path", "rule",
                    F.coalesce("rule_verdict", "alias_verdict", F.lit("allow")).alias("verdict")))

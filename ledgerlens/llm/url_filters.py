"""Allow and block pages by rules on their urls, and carry the decisions over to aliases.

A page is often reached by several urls: redirects lead to it, pages name a
canonical url, and links carry fragments or tracking parameters. Urls joined by
such edges form one component. A block decision on one url holds for the whole
component, unless a rule allows one of its urls explicitly; a url's own rule always
comes first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.storage import stored

#: Query parameters that don't change the page.
TRACKING = "utm_[a-z]+|fbclid|gclid|ref"


@dataclass(frozen=True)
class Rule:
    """``place`` is a host and the beginning of a path, like ``example.com/en/``; subdomains are included."""

    verdict: str
    place: str


def url_host(url: Column) -> Column:
    """Host of a url, A-Z in lower case: what follows the first ``://`` up to ``/``, ``?`` or ``#``; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Path of a url, up to ``?`` or ``#``; empty if the url has no ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, F.lit("://"))
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def tidy_url(url: Column) -> Column:
    """The url by https, without fragment, tracking parameters and closing slash; unchanged if it has no ``://``."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.regexp_replace(F.regexp_replace(query, rf"(^|&)(?:{TRACKING})=[^&]*", ""), "^&", "")
    plain = F.concat(F.lit("https://"), url_host(url), F.regexp_replace(url_path(url), "/+$", ""))
    return F.when(url.contains("://"), F.when(kept == "", plain).otherwise(F.concat(plain, F.lit("?"), kept))).otherwise(url)


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Edges ``(a, b)`` from each page's url to its tidy form, its canonical url and the target of its redirect.

    Links without a host belong to the page's site, those without a leading slash to its folder.
    """
    url, html = F.col(url_col), F.col(html_col)
    canonical = F.regexp_extract(html, r"""(?is)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([^"'\s>]+)""", 1)
    redirect = F.regexp_extract(
        html, r"""(?is)<meta\b(?=[^>]*\bhttp-equiv=["']?refresh\b)[^>]*\bcontent=["']?[^"'>]*?url=["']?([^"'\s>]+)""", 1)
    low = F.lower(html)
    targets = F.array(url, F.when(low.contains("canonical"), canonical), F.when(low.contains("refresh"), redirect))
    site = F.regexp_extract(url, r"^[^/]*://[^/?#]*", 0)
    folder = F.concat(site, F.coalesce(F.nullif(F.regexp_extract(url_path(url), "^.*/", 0), F.lit("")), F.lit("/")))
    links = (pages.where(url.isNotNull())
             .select(url.alias("a"), site.alias("site"), folder.alias("folder"), F.explode(targets).alias("target"))
             .where("target IS NOT NULL AND target != ''"))
    full = F.when(F.col("target").startswith("//"), F.concat(F.lit("https:"), "target")).when(
        F.col("target").startswith("/"), F.concat("site", "target")).when(
        (F.col("site") != "") & ~F.col("target").contains("://"), F.concat("folder", "target")).otherwise(F.col("target"))
    return links.select("a", tidy_url(full).alias("b")).distinct()


def matching_rules(urls: DataFrame, rules: Sequence[Rule] | DataFrame) -> DataFrame:
    """The longest rule that fits each url: ``(url, rule, verdict)``, for urls that a rule fits.

    Each url meets only the rules on its host and the domains above it, so the rules
    may be a large table with columns ``verdict`` and ``place``. Of equally long rules
    an allowing one wins.
    """
    if not isinstance(rules, DataFrame):
        rules = urls.sparkSession.createDataFrame([(r.verdict, r.place) for r in rules], "verdict string, place string")
    rules = rules.select("verdict", "place", F.substring_index("place", "/", 1).alias("domain"),
                         F.expr("substring(place, instr(place, '/'))").alias("start"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    return (urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
            .where("host != ''").select("url", "path", F.explode(domains).alias("domain"))
            .join(rules, "domain").where(F.col("path").startswith(F.col("start")))
            .groupBy("url").agg(F.min(F.struct((-F.length("place")).alias("short"), "verdict", "place")).alias("best"))
            .select("url", F.col("best.place").alias("rule"), F.col("best.verdict").alias("verdict")))


def judge_pages(pages: DataFrame, rules: Sequence[Rule] | DataFrame, links: DataFrame | None = None,
                id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Verdict on every page: ``(id, host, path, rule, verdict)``, one row per input row.

    ``rule`` is the longest rule that fits the url itself, and its verdict holds.
    Without one, the verdict is ``allow`` if a rule allows an alias, else ``block`` if a
    rule blocks one, else ``allow``. ``links(a, b)`` are further pairs of urls known to
    be aliases, such as a crawler's redirects. A null url has an empty host and path and
    is allowed.
    """
    edges = page_links(pages, url_col, html_col)
    if links is not None:
        edges = edges.union(links.select("a", "b"))
    members = stored(connected_components(edges), "aliases")
    ruled = stored(matching_rules(members.select(F.col("node").alias("url")), rules), "ruled-urls")
    known = members.join(ruled, members["node"] == ruled["url"])
    groups = known.groupBy("component").agg(F.min("verdict").alias("group_verdict"))
    by_url = (members.join(ruled, members["node"] == ruled["url"], "left").join(groups, "component", "left")
              .select(F.col("node").alias("known_url"), "rule",
                      F.coalesce("verdict", "group_verdict").alias("found_verdict")))
    own = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"))
    return own.join(by_url, own["url"] == by_url["known_url"], "left").select(
        "id", F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"),
        F.coalesce(url_path(F.col("url")), F.lit("")).alias("path"), "rule",
        F.coalesce("found_verdict", F.lit("allow")).alias("verdict"))

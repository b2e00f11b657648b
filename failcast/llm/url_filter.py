"""Allow and block decisions for pages, carried over to other addresses of the same page.

Rules name a host (with its subdomains) and the start of a path. A page that
no rule fits takes the decision of its aliases: the addresses that redirects,
canonical links and common variants of an address connect with it. Where aliases
disagree, an explicit allow wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failcast.llm.components import connected_components
from failcast.llm.tables import join_spread, stored

#: verdict, host, start of the path
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
_CANONICAL = r"""(?i)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([^"'\s>]+)"""
_REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv=["']?refresh\b)[^>]*\burl=["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment, A-Z as a-z; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL if none does."""
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[0]))  # allow before block
    fits = [
        F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
        for v, h, p in ordered
    ]
    return F.coalesce(*fits, F.lit(None))


def canonical_address(url: Column) -> Column:
    """An address without what usually doesn't change the page.

    That is the scheme, a leading ``www.`` or ``m.``, the fragment, tracking and
    referrer parameters, and a final slash, ``index.html`` or ``.html``.
    """
    host = F.regexp_replace(host_of(url), r"^(?:www|m)\.(?=[^.]+\.)", "")
    path = F.regexp_replace(path_of(url), r"(?:/index)?\.html?$|/$", "")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: ~p.rlike("^$|^(?:utm_[a-z]+|ref|fbclid|gclid)(?:=|$)")))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` parts carried out."""
    parts = F.split(path, "/")
    up = lambda kept: F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1)))
    kept = F.aggregate(parts, F.array().cast("array<string>"), lambda kept, p: F.when(p == "..", up(kept)).when(p == ".", kept).otherwise(F.array_append(kept, p)))
    # A path that ends in dots names a folder.
    return F.when(path.rlike(r"(?:^|/)\.\.?(?:/|$)"), F.concat(F.array_join(kept, "/"), F.when(path.rlike(r"/\.\.?$"), "/").otherwise(""))).otherwise(path)


def resolved(link: Column, url: Column) -> Column:
    """The whole address of a ``link`` in the page at ``url``."""
    scheme, host = F.regexp_extract(url, r"^((?s:.*?):)//", 1), F.regexp_extract(url, r"^((?s:.*?)://[^/?#]*)", 1)
    page = F.regexp_extract(url, r"^([^?#]*)", 1)
    folder = F.when(path_of(url) == "", "/").otherwise(F.regexp_extract(path_of(url), r"^(.*/)", 1))
    path, rest = F.regexp_extract(link, r"^([^?#]*)", 1), F.regexp_extract(link, r"^[^?#]*(.*)$", 1)
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.startswith("//"), F.concat(scheme, link))
        .when(link.startswith("/"), F.concat(host, _without_dots(path), rest))
        .when(path == "", F.concat(page, rest))
        .otherwise(F.concat(host, _without_dots(F.concat(folder, path)), rest))
    )


def alias_links(pages: DataFrame) -> DataFrame:
    """``source`` and ``target`` for each page and the address that its HTML redirects to or calls canonical.

    Targets without a host belong to the page's own, those without a leading slash to the page's folder.
    """
    targets = F.array(*(F.regexp_extract("html", pattern, 1) for pattern in (_CANONICAL, _REFRESH)))
    found = pages.where("html is not null and url like '%://%'").select("url", F.explode(F.filter(targets, lambda t: t != "")).alias("to"))
    return found.select(F.col("url").alias("source"), resolved(F.col("to"), F.col("url")).alias("target"))


def judge_pages(pages: DataFrame, redirects: DataFrame | None = None, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``aliases_decided`` of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``redirects`` (``source``, ``target``)
    may add links known from crawling. A fitting rule decides; else an allow
    among the page's aliases, else a block among them; else the page is allowed.
    A NULL address, or one without ``://``, has no host, path or aliases and is
    allowed. Repeated rows each get a row; other columns are ignored.

    Decisions are combined per address, then per group of linked addresses, so a
    group of any size is summed up before it is shuffled.
    """
    def judged(urls: DataFrame) -> DataFrame:
        url = F.col("url")
        parts = urls.withColumns({"host": host_of(url), "path": path_of(url), "address": F.when(url.contains("://"), canonical_address(url))})
        return parts.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)).drop("url")

    links = alias_links(pages)
    links = stored(links if redirects is None else links.union(redirects.select("source", "target").where("source like '%://%' and target like '%://%'")), "aliases")
    # Addresses that are only linked to count as well: a redirect to a blocked page is blocked.
    linked = judged(links.select(F.explode(F.array("source", "target")).alias("url"))).select("address", "fit")
    links = links.select(canonical_address(F.col("source")).alias("a"), canonical_address(F.col("target")).alias("b"))
    rows = stored(judged(pages.select("page_id", "url")), "judged-pages")
    every = rows.where("address is not null").select("address", "fit").union(linked)
    groups = connected_components(links).select(F.col("node").alias("address"), "component")
    allowed, blocked = (F.max(F.col("fit.verdict") == v) for v in ("allow", "block"))
    by_address = every.groupBy("address").agg(allowed.alias("allowed"), blocked.alias("blocked"))
    grouped = by_address.join(groups, "address", "left").withColumn("component", F.coalesce("component", "address"))
    decided = grouped.groupBy("component").agg(F.max("allowed").alias("allowed"), F.max("blocked").alias("blocked")).where("allowed is not null")
    aliases = grouped.select("address", "component").join(decided, "component").select("address", F.when(F.col("allowed"), "allow").otherwise("block").alias("group_verdict"))
    return join_spread(rows, aliases, ["address"]).select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", "group_verdict", F.lit("allow")).alias("verdict"),
        (F.col("fit").isNull() & F.col("group_verdict").isNotNull()).alias("aliases_decided"),
    )

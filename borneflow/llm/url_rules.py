"""URL filtering with redirect equivalence.

Rules name a host and a path prefix. Redirects and canonical links say that
two addresses are one resource; connected components over those links carry a
block decision to every alias. An address that a rule names directly keeps
that rule's verdict, and an explicit allow anywhere in the component outweighs
its blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from borneflow.llm.common import stored
from borneflow.operators.graph import connected_components

# (verdict, host, path prefix)
DEFAULT_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# Query parameters that name the visitor's way to a page, not the page.
TRACKING = r"(?<=[?&])(utm_[a-z]+|gclid|fbclid|ref)=[^&#]*&?"
REFRESH_TAG = r"""(?is)<meta\s[^>]*http-equiv\s*=\s*["']?refresh["']?[^>]*>"""
REFRESH_URL = r"""(?is)[;,"'\s]url\s*=\s*["']?([^"'>\s]+)"""
CANONICAL_TAG = r"""(?is)<link\s[^>]*rel\s*=\s*["']?canonical["']?[^>]*>"""
HREF = r"""(?is)\shref\s*=\s*["']?([^"'>\s]+)"""


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in
    lower case (A-Z only); empty without ``://`` or for NULL."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct (``rule``, ``verdict``), or NULL."""
    best = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        best = F.when(
            fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        ).otherwise(best)
    return best


def address(url: Column) -> Column:
    """The name of a resource: host, path and query without tracking
    parameters. Scheme, fragment and a final slash make no difference."""
    query = F.regexp_replace(F.regexp_extract(_after_scheme(url), r"^[^?#]*(\?[^#]*)", 1), TRACKING, "")
    path = F.regexp_replace(url_path(url), "/+$", "")
    return F.concat(url_host(url), path, F.regexp_replace(query, "[?&]$", ""))


def _without_dots(path: Column) -> Column:
    """The path with its ``.`` and ``..`` steps taken."""
    none = F.array().cast("array<string>")
    steps = F.aggregate(
        F.split(F.substring(path, 2, 1 << 30), "/"),
        none,
        lambda a, x: F.when(x == "..", F.slice(a, 1, F.greatest(F.size(a) - 1, F.lit(0)))).when(x == ".", a).otherwise(F.concat(a, F.array(x))),
    )
    # A path that ends in such a step names a folder.
    folder = F.when(path.rlike(r"/\.\.?$") & (F.size(steps) > 0), "/").otherwise("")
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.concat(F.lit("/"), F.array_join(steps, "/"), folder)).otherwise(path)


def resolve(link: Column, base: Column) -> Column:
    """The full address that a link on the page ``base`` leads to; NULL for
    empty links, places within the page and schemes without a host."""
    site = F.concat(F.lit("http://"), url_host(base))
    folder = F.regexp_replace(url_path(base), "[^/]*$", "")
    full = (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.rlike("^([A-Za-z][A-Za-z0-9+.-]*:|#|$)"), None)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(site, link))
        .when(link.startswith("?"), F.concat(site, url_path(base), link))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), link))
    )
    rest = F.regexp_extract(_after_scheme(full), r"^[^?#]*(.*)$", 1)
    return F.when(full.isNotNull(), F.concat(F.lit("http://"), url_host(full), _without_dots(url_path(full)), rest))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Full addresses ``from_url``, ``to_url`` of pages and the targets of
    their refresh redirects and canonical links."""
    url, html = F.col(url_col), F.col(html_col)
    targets = F.array(
        F.regexp_extract(F.regexp_extract(html, REFRESH_TAG, 0), REFRESH_URL, 1),
        F.regexp_extract(F.regexp_extract(html, CANONICAL_TAG, 0), HREF, 1),
    )
    tagged = pages.where(url.contains("://") & html.rlike(r"(?i)http-equiv\s*=\s*.?refresh|rel\s*=\s*.?canonical"))
    links = tagged.select(url.alias("from_url"), F.explode(targets).alias("link")).where("link != ''")
    link = F.replace("link", F.lit("&amp;"), F.lit("&"))
    return links.select("from_url", resolve(link, F.col("from_url")).alias("to_url"))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]] = DEFAULT_RULES,
    redirects: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` (NULL when
    none fits), ``verdict`` and ``alias_verdict`` (what the page's aliases
    say; NULL when no rule names any of them).

    ``redirects`` may add observed redirects as (``from_url``, ``to_url``).
    The page's own rule decides. Without one, the verdict is ``allow`` if a
    rule allows one of its aliases, else ``block`` if a rule blocks one, else
    ``allow``. NULL urls and urls without ``://`` have empty host and path, no
    aliases, and are allowed. Repeated rows are judged one by one; an empty
    table gives no rows.
    """
    url = F.col(url_col)
    links = page_links(pages, url_col, html_col)
    if redirects is not None:
        links = links.unionByName(redirects.select("from_url", resolve(F.col("to_url"), F.col("from_url")).alias("to_url")))

    def end(name: str) -> Column:
        # Rules see the full address: its name has lost the final slash.
        full = F.col(name)
        return F.struct(address(full).alias("node"), matching_rule(url_host(full), url_path(full), rules)["verdict"].alias("verdict"))

    ends = links.select(end("from_url").alias("src"), end("to_url").alias("dst"))
    ends = stored(ends.where("src.node != '' and dst.node != ''").distinct(), "redirects")
    edges = ends.select(F.col("src.node").alias("src"), F.col("dst.node").alias("dst")).where("src != dst").distinct()
    own = pages.select(
        F.col(id_col).alias("page_id"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        F.coalesce(address(url), F.lit("")).alias("node"),
    ).withColumn("own", matching_rule(F.col("host"), F.col("path"), rules))
    # Addresses that no link joins still meet their spellings (scheme, fragment, tracking).
    linked = connected_components(edges)
    named = own.where("own is not null and node != ''").select("node", "own.verdict")
    targets = ends.select(F.explode(F.array("src", "dst")).alias("end")).select("end.node", "end.verdict").where("verdict is not null")
    votes = named.unionByName(targets).distinct().join(linked, "node", "left")
    group = F.coalesce("component", "node")
    # "allow" sorts before "block": the smallest verdict is the one that holds.
    said = votes.groupBy(group.alias("group")).agg(F.min("verdict").alias("alias_verdict"))
    return (
        own.join(linked, "node", "left")
        .withColumn("group", group)
        .join(said, "group", "left")
        .select(
            "page_id",
            "host",
            "path",
            "own.rule",
            F.coalesce("own.verdict", "alias_verdict", F.lit("allow")).alias("verdict"),
            "alias_verdict",
        )
    )

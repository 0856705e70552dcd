"""URL rules whose block decisions reach all aliases of a page.

A redirect or a canonical link says that two URLs stand for one page. Connected components over these
links gather a page's aliases; one blocked alias blocks those that no rule names, unless another alias
is explicitly allowed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.llm.components import components
from airlake.session import ensure_checkpoint_dir

ALLOW, BLOCK = "allow", "block"
#: Host with all its subdomains, leading path, and verdict.
RULES = [("com", "/", ALLOW), ("example.com", "/en/", BLOCK), ("www.example.com", "/en/", ALLOW),
         ("net", "/es/", BLOCK), ("net", "/fr/", BLOCK)]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Scheme and host.
_SITE = r"(?s)^.*?://[^/?#]*"


def host_of(url: Column) -> Column:
    """The part after the first :// up to /, ? or #, with A-Z lower-cased; empty if there is none."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The part after the host up to ? or #; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits: struct<rule string, verdict string>, or null."""
    def longer(found: Column | None, rule: tuple[str, str, str]) -> Column:
        name, start, verdict = rule
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        given = F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))
        return F.when(fits, given) if found is None else found.when(fits, given)

    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    found = reduce(longer, sorted(rules, key=lambda r: -len(r[0] + r[1])), None)
    return none if found is None else found.otherwise(none)


def normal_form(url: Column) -> Column:
    """One spelling for the URLs of a page: scheme and host in lower case, a path of at least /, no fragment."""
    page = F.substring_index(url, "#", 1)
    site = F.regexp_extract(page, _SITE, 0)
    rest = F.substring(page, F.length(site) + 1, F.length(page))
    return F.when(site == "", page).otherwise(F.concat(F.lower(site), F.when(rest.startswith("/"), "").otherwise("/"), rest))


def _without_dots(path: Column) -> Column:
    """Resolve the steps . and .. of a path that starts with a slash."""
    steps = F.split(F.regexp_replace(path, r"(^|/)(\.\.?)$", "$1$2/"), "/")
    first = F.slice(steps, 1, 1)
    walked = F.aggregate(F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"), lambda done, step: F.when(step == ".", done).when(
        step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).otherwise(F.array_append(done, step)))
    return F.array_join(F.concat(first, walked), "/")


def resolved(target: Column, url: Column) -> Column:
    """A link's target as a whole URL, read from the page `url` as browsers do; targets of other kinds, like mailto:, give null."""
    page = normal_form(url)
    site, path = F.regexp_extract(page, _SITE, 0), F.regexp_replace(F.regexp_replace(page, _SITE, ""), r"(?s)\?.*$", "")
    folder = F.regexp_extract(path, r"(?s)^.*/", 0)
    to, query = F.regexp_extract(target, r"(?s)^[^?#]*", 0), F.regexp_extract(target, r"(?s)[?#].*$", 0)
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), None)
            .when(target.startswith("//"), F.concat(F.substring_index(page, "//", 1), target))
            .when(target.startswith("#"), page)
            .when(target.startswith("?"), F.concat(site, path, target))
            .otherwise(F.concat(site, _without_dots(F.when(to.startswith("/"), to).otherwise(F.concat(folder, to))), query)))


def page_links(pages: DataFrame) -> DataFrame:
    """Canonical links and redirects that pages declare in their html: (url, target).

    Targets become whole URLs, relative ones by their page's. Those that aren't of pages are left out.
    """
    tag = lambda name, mark: F.regexp_extract("html", rf"(?is)<{name}\b(?=[^>]*\b{mark})[^>]*>", 0)
    canonical = F.regexp_extract(tag("link", r"rel\s*=\s*[\"']?canonical\b"), r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(tag("meta", r"http-equiv\s*=\s*[\"']?refresh\b"), r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    found = (pages.where(F.col("html").rlike("(?i)canonical|refresh") & F.col("url").contains("://"))
             .select("url", F.explode(F.array(canonical, refresh)).alias("to")).where("to != ''"))
    plain = F.regexp_replace("to", "(?i)&(amp|#38|#x26);", "&")
    return found.select("url", resolved(plain, F.col("url")).alias("target")).where(F.col("target").isNotNull())


def judge(pages: DataFrame, links: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Add host, path, rule and verdict to pages (page_id, url).

    `links` has two columns of URLs that stand for one page each; fragments and the case of hosts don't
    matter. `rules` is a list short enough to be checked one after another. A rule that fits a page's own URL decides.
    Other pages are blocked if a rule blocks one of their aliases and none allows one; else they are
    allowed, as are null URLs and those without ://.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    groups = components(links.select(*[normal_form(F.col(c)).alias(c) for c in links.columns])).checkpoint()
    ruled = groups.withColumn("given", rule_for(host_of(F.col("node")), path_of(F.col("node")), rules)["verdict"])
    decided = ruled.groupBy("component").agg(
        F.when(F.bool_or(F.col("given") == ALLOW), ALLOW).when(F.bool_or(F.col("given") == BLOCK), BLOCK).alias("shared"))
    blocked = (groups.join(decided.where(F.col("shared") == BLOCK).checkpoint(), "component")
               .select(F.col("node").alias("alias"), "shared").checkpoint())
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    own = pages.select("page_id", "url", host.alias("host"), path.alias("path"), rule_for(host, path, rules).alias("own"))
    return own.join(blocked, normal_form(F.col("url")) == F.col("alias"), "left").select(
        "page_id", "url", "host", "path", "own.rule", F.coalesce("own.verdict", "shared", F.lit(ALLOW)).alias("verdict"))


def page_verdicts(spark, sf_dir: str) -> DataFrame:
    """The verdict on every page, with links taken from the pages themselves."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return judge(pages, page_links(pages), RULES).select("page_id", "host", "path", "rule", "verdict")

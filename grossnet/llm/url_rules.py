"""URL filters: many pattern rules, each looked up by its rarest literal token.

Every rule names literal tokens that a matching URL must contain.  A rule is
filed under the one that is rarest in the URLs at hand, so the tokens of a URL
fetch a few candidate rules and only those run their regular expression.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = "[a-z0-9]+"
RULE_COLUMNS = "rule string, verdict string, pattern string, tokens array<string>, weight int"


class SiteRule(NamedTuple):
    """Allow or block a host with its subdomains, below a path: ``example.org/es/``."""

    rule: str
    verdict: str


class PatternRule(NamedTuple):
    """Verdict for URLs that match a regular expression and contain all tokens."""

    pattern: str
    tokens: tuple[str, ...]
    verdict: str


# Pages without prose of their own, judged when no site rule fits.
PAGE_PATTERNS = (
    PatternRule(r"^[^?#]*/login([/?#.]|$)", ("login",), "block"),
    PatternRule(r"^[^?#]*/signup([/?#.]|$)", ("signup",), "block"),
    PatternRule(r"^[^?#]*/cart([/?#.]|$)", ("cart",), "block"),
    PatternRule(r"^[^?#]*/checkout([/?#.]|$)", ("checkout",), "block"),
    PatternRule(r"^[^#]*[?&]sessionid=", ("sessionid",), "block"),
)


def judge_urls(
    pages: DataFrame,
    sites: tuple[SiteRule, ...],
    patterns: tuple[PatternRule, ...] = PAGE_PATTERNS,
    default: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict.

    The longest site rule that fits decides; ``rule`` names it.  Without one,
    a matching pattern rule decides (the last by pattern, if several do),
    else ``default``.  The host ends at the first ``/``, ``?`` or ``#`` after
    ``://`` and has A-Z lower-cased; a null URL or one without ``://`` has an
    empty host and path.  Repeated rows each keep a row.
    """
    rest = F.expr("substring(url, locate('://', url) + 3)")
    has_host = F.col("url").contains("://")
    host = F.when(has_host, F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    path = F.when(has_host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))
    # Repeated rows are counted first, so that one very common URL is judged once.
    urls = (
        pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
        .groupBy("page_id", "url")
        .agg(F.count("*").alias("copies"))
        .withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})
    )
    tokens = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce("url", F.lit(""))), F.lit(f"({_TOKEN})")))
    index = _by_rarest_token(urls.select(F.explode(tokens).alias("token")), _rule_table(pages, sites, patterns))
    fits = F.expr("if(site, concat(host, path), url) RLIKE pattern")
    found = F.struct("weight", "rule", "verdict")
    judged = (
        urls.withColumn("token", F.explode_outer(tokens))
        .join(index, "token", "left")
        .groupBy("page_id", "url", "copies", "host", "path")
        .agg(F.max(F.when(fits, found)).alias("best"))
    )
    return judged.select("page_id", "host", "path", F.expr("if(best.weight > 0, best.rule, NULL)").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"), F.expr("explode(sequence(1, copies))")).drop("col")


def _rule_table(pages: DataFrame, sites: tuple[SiteRule, ...], patterns: tuple[PatternRule, ...]) -> DataFrame:
    """Both kinds of rule as rows; a longer site rule weighs more."""
    rows = []
    for rule, verdict in sites:
        host, slash, path = rule.partition("/")
        # The last path token may go on in the URL, so it is no literal token
        # unless a delimiter follows it.
        literal = host + slash + path
        tokens = [m[0] for m in re.finditer(_TOKEN, literal.lower()) if m.end() < len(literal)]
        pattern = rf"^([^/]*\.)?{_quoted(host.lower())}{_quoted(slash + path)}"
        rows.append((rule, verdict, pattern, tokens, len(rule)))
    rows += [(p.pattern, p.verdict, p.pattern, list(p.tokens), 0) for p in patterns]
    return pages.sparkSession.createDataFrame(rows, RULE_COLUMNS)


def _quoted(text: str) -> str:
    return re.sub(r"([^\w/-])", r"\\\1", text)


def _by_rarest_token(seen: DataFrame, rules: DataFrame) -> DataFrame:
    by_token = rules.select("*", F.explode("tokens").alias("token"))
    uses = seen.join(by_token.select("token").distinct(), "token", "left_semi").groupBy("token").agg(F.count("*").alias("uses"))
    ranked = by_token.join(uses, "token", "left").groupBy("rule", "verdict", "pattern", "weight")
    return ranked.agg(F.min(F.struct(F.coalesce("uses", F.lit(0)), "token"))["token"].alias("token")).withColumn("site", F.col("weight") > 0)

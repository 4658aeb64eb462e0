"""Allow or block URLs by pattern rules, in Spark SQL.

Evaluating every rule against every URL is too slow for a real blocklist. Each rule is therefore
indexed by one token that any matching URL must contain: the rarest such token in the input URLs.
URLs are joined to the rules on their tokens, and regexes are evaluated only for those candidates.

Rules are rows of `(rule, verdict, priority, regex, tokens)`. Create them with `build_site_rules`
and `build_wildcard_rules`, whose results can be unioned.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.llm.expressions import text_or_empty
from metricloom.llm.joins import (
    MAX_BROADCAST_ROWS,
    LookupTable,
    broadcast_or_salted_join,
)
from metricloom.sources.storage import materialize

WILDCARD_PRIORITY, SITE_PRIORITY = 0, 1

_TOKEN = "[a-z0-9]+"

# Fallback join key for rules without a complete token. It is added to every URL's tokens.
_MATCH_ALL_TOKEN = ""


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from `(host, path, verdict)` rows, named by their host and path.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. Only
    the path is case-sensitive, and a null path is treated as empty. Site rules take precedence
    over wildcard rules.
    """
    host = _ascii_lower(F.col("host"))
    path = text_or_empty("path")
    path_regex = F.when(path == "", F.lit(r"(?=[/?]|\z)")).otherwise(
        _escape_regex(path)
    )
    regex = F.concat(F.lit(r"^(?:[^/?]*\.)?"), _escape_regex(host), path_regex)
    name = F.concat(host, path)
    wildcard = F.concat(F.lit("."), host, F.lit("/"), _ascii_lower(path), F.lit("*"))
    return _build_rules(sites, name, SITE_PRIORITY, regex, wildcard)


def build_wildcard_rules(patterns: DataFrame) -> DataFrame:
    """Build case-insensitive rules from `(pattern, verdict)`, matched in the host, path and query.

    `*` matches any characters, and `^` matches a token boundary: a non-alphanumeric character or
    either end of the string. So `^casino^` matches `casino-win.test` but not `occasinos.test`.
    """
    pattern = _ascii_lower(F.col("pattern"))
    regex = F.concat(
        F.lit("(?is)"), F.replace(_escape_regex(pattern), F.lit(r"\*"), F.lit(".*"))
    )
    regex = F.replace(regex, F.lit(r"\^"), F.lit(r"(?:^|[^a-z0-9]|\z)"))
    wildcard = F.concat(F.lit("*"), pattern, F.lit("*"))
    return _build_rules(patterns, F.col("pattern"), WILDCARD_PRIORITY, regex, wildcard)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_broadcast_rules: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `priority` and `verdict` per `(page_id, url)` row.

    Among matching rules, the highest priority wins, then the longest rule, then a blocking rule.
    If none match, the rule is null and the verdict is `default`. A URL that is null or has no `://`
    gets an empty host and path. Duplicate rows and null ids are preserved; other columns are
    ignored. Rules with a null host, pattern or verdict are skipped.

    Up to `max_broadcast_rules` rules are broadcast. Larger rule sets use a salted shuffle join that
    spreads the URLs of a hot token, such as `com`, across many tasks. The result is the same.
    """
    urls = _parse_urls(pages)
    index = index_rules(urls, rules, max_broadcast_rules)
    tokens = urls.select(
        "page", "target", F.explode(_tokens(F.col("target"))).alias("token")
    )
    precedence = F.struct(
        "priority", F.length("rule"), F.col("verdict") == "block", "rule"
    )
    best_matches = (
        broadcast_or_salted_join(
            tokens, index, "token", salt_by="page", max_rows=max_broadcast_rules
        )
        .filter(F.regexp_like("target", "regex"))
        .groupBy("page")
        .agg(
            F.max_by(F.struct("rule", "priority", "verdict"), precedence).alias(
                "winner"
            )
        )
    )
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    return urls.join(best_matches, "page", "left").select(
        "page.page_id", "host", "path", "winner.rule", "winner.priority", verdict
    )


def index_rules(
    urls: DataFrame, rules: DataFrame, max_broadcast_rules: int
) -> DataFrame:
    """Return the distinct rules, each with its least frequent `token` among the URLs' `target`s."""
    candidates = rules.withColumn(
        "token", F.explode(F.array_append("tokens", _MATCH_ALL_TOKEN))
    )
    url_tokens = urls.select(F.explode(_tokens(F.col("target"))).alias("token"))
    rule_tokens = materialize(candidates.select("token").distinct())
    if rule_tokens.count() <= max_broadcast_rules:
        frequencies = (
            url_tokens.join(F.broadcast(rule_tokens), "token").groupBy("token").count()
        )
    else:
        frequencies = url_tokens.groupBy("token").count().join(rule_tokens, "token")
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return (
        LookupTable(frequencies)
        .add("count", candidates, "token", salt_by="regex")
        .groupBy("rule", "verdict", "priority", "regex")
        .agg(F.min_by("token", sort_key).alias("token"))
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    """Parse URLs and add `target`, the concatenated host, path and query that rules match on."""
    url = text_or_empty("url")
    host, path, query = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)([^#]*)", n) for n in (1, 2, 3)
    )
    page_key = F.struct("page_id", F.xxhash64(url).alias("url_hash"))
    parts = pages.select(page_key, _ascii_lower(host), path, query).toDF(
        "page", "host", "path", "rest"
    )
    return parts.withColumn("target", F.concat("host", "path", "rest"))


def _build_rules(
    df: DataFrame, name: Column, priority: int, regex: Column, wildcard: Column
) -> DataFrame:
    """Build rule rows, omitting tokens next to a `*` in `wildcard` because they may be partial."""
    tokens = F.regexp_extract_all(
        wildcard, F.lit(f"(?<![a-z0-9*]){_TOKEN}(?![a-z0-9*])"), 0
    )
    return df.select(
        name.alias("rule"),
        "verdict",
        F.lit(priority).alias("priority"),
        regex.alias("regex"),
        tokens.alias("tokens"),
    ).dropna()


def _tokens(target: Column) -> Column:
    tokens = F.regexp_extract_all(_ascii_lower(target), F.lit(_TOKEN), 0)
    return F.array_append(F.array_distinct(tokens), _MATCH_ALL_TOKEN)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _escape_regex(literal: Column) -> Column:
    return F.regexp_replace(literal, r"\p{Punct}", r"\\$0")

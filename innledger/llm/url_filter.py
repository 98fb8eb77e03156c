"""Filter URLs against a large set of pattern rules using an inverted token index.

Each rule is indexed by its rarest literal token, measured over the input URLs. Joining a URL's
tokens to the index yields its candidate rules, and only those regexes are evaluated. Both the index
and the URLs are DataFrames, so either side can be arbitrarily large.
"""

import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.distributed.groups import lookup
from innledger.llm.columns import with_lookup_value, with_struct_fields
from innledger.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """A pattern matched against the URL after ``://``. The matching rule with the highest ``priority`` applies.

    Patterns use Adblock-style syntax: ``*`` matches any text, ``^`` a separator or the end of the URL, and a
    leading ``||`` the start of the host or of one of its labels. All other characters are literal and
    case-sensitive. Hosts are lowercased before matching.
    """

    name: str
    pattern: str
    verdict: str
    priority: int = 0


def site_rule(host: str, path: str, verdict: str) -> Rule:
    """Build a rule for a ``path`` prefix on a host and its subdomains. It overrides default-priority rules."""
    return Rule(host + path, f"||{host}{path}", verdict, priority=1)


def create_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    return spark.createDataFrame(
        list(rules), "name string, pattern string, verdict string, priority int"
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_column: str = "url"
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the name of the best matching ``rule``, and its ``verdict``.

    ``rules`` has the columns of ``Rule``; rows with a null pattern or verdict are ignored. Priority ties are
    broken by longest pattern, then ``allow``, then the name that sorts last. If no rule matches, ``rule`` is
    null and the verdict is ``default``. A URL that is null or lacks ``://`` has an empty host and path.
    """
    after_scheme = F.regexp_extract(
        F.coalesce(url_column, F.lit("")), r"(?s)://(.*)", 1
    )
    host = _lower_ascii(F.regexp_extract(after_scheme, r"[^/?#]*", 0))
    after_host = F.substr(after_scheme, F.length(host) + 1)
    address = F.concat(host, after_host)

    matches = find_candidate_rules(pages.select(address.alias("address")), rules).where(
        F.regexp_like("address", "regex")
    )
    rank = F.struct(
        "priority", F.length("pattern"), F.col("verdict") == ALLOW, "name", "verdict"
    )
    best_matches = matches.groupBy("address").agg(F.max(rank))

    def build_result(rule: Column) -> Column:
        path = F.regexp_extract(after_host, r"[^?#]*", 0)
        verdict = F.coalesce(rule["verdict"], F.lit(default))
        return F.struct(
            host.alias("host"),
            path.alias("path"),
            rule["name"].alias("rule"),
            verdict.alias("verdict"),
        )

    pages, match_column = with_lookup_value(pages, address, best_matches)
    return with_struct_fields(pages, build_result(F.col(match_column))).drop(
        match_column
    )


def find_candidate_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each distinct ``address`` to its candidate rules and their ``regex`` through the token index."""
    url_tokens = addresses.distinct().select(
        "address", _explode_tokens("address", r"[a-z0-9]+")
    )
    rules = rules.select(*Rule._fields).dropna(subset=["pattern", "verdict"])
    # Only a token delimited on both sides by non-wildcards is guaranteed to be a complete URL token.
    rule_tokens = materialize(
        rules.select(
            "*", _explode_tokens("pattern", r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])")
        )
    )
    counts = (
        lookup(url_tokens, rule_tokens.select("token"), ["token"], "left_semi")
        .groupBy("token")
        .count()
    )
    token_rank = F.struct(F.col("token") == "", F.coalesce("count", F.lit(0)), "token")
    index = (
        lookup(rule_tokens, counts, ["token"])
        .groupBy(*Rule._fields)
        .agg(F.min(token_rank)["token"].alias("token"))
    )
    # Materializing gives Spark the index size, so it can broadcast a small index instead of shuffling the tokens.
    return lookup(
        url_tokens,
        materialize(index.withColumn("regex", _to_regex(F.col("pattern")))),
        ["token"],
        "inner",
    )


def _explode_tokens(column: str, pattern: str) -> Column:
    """Explode the distinct tokens plus the empty token, which indexes rules that have no complete token."""
    tokens = F.regexp_extract_all(_lower_ascii(F.col(column)), F.lit(pattern), 0)
    return F.explode(F.array_append(F.array_distinct(tokens), "")).alias("token")


def _to_regex(pattern: Column) -> Column:
    body = F.regexp_replace(
        F.regexp_replace(pattern, r"^\|\|", ""), r"[\p{Punct}&&[^*^]]", r"\\$0"
    )
    body = F.replace(
        F.replace(body, F.lit("*"), F.lit(".*")),
        F.lit("^"),
        F.lit(r"(?:[^A-Za-z0-9]|\z)"),
    )
    anchor = F.when(pattern.startswith("||"), r"^(?:[^/?#]*\.)?").otherwise("")
    return F.concat(F.lit("(?s)"), anchor, body)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)

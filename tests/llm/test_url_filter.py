import random
import re

import pytest

from innledger.llm import jobs, jobs_sql
from innledger.llm.tables import read_table
from innledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    find_candidate_rules,
    classify_urls,
    create_rule_table,
)
from tests.llm.support import (
    as_tuples,
    run_duckdb_query,
    column,
    preserves_other_columns,
    with_conflicting_columns,
)

# Synthetic URLs mapped to their expected (host, path, site rule, verdict).
EXPECTED_BY_URL = {
    None: ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    "example.net/de/": ("", "", None, ALLOW),
    "http://A.Example.NET/en/X?q#f": (
        "a.example.net",
        "/en/X",
        "example.net/en/",
        ALLOW,
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
    "://net/": ("net", "/", "net/", BLOCK),
    "http://example.net": ("example.net", "", None, ALLOW),
    "http://planet/": ("planet", "/", None, ALLOW),
    "http://example.net:80/": ("example.net:80", "/", None, ALLOW),
    "http://É.com?to=http://a.net/": ("É.com", "", None, ALLOW),
    "http://a.com/b.net/\n": ("a.com", "/b.net/\n", None, ALLOW),
    "http://casino.example.org/fr/1": ("casino.example.org", "/fr/1", "org/fr/", ALLOW),
    "http://casino.example.org/de/1": ("casino.example.org", "/de/1", None, BLOCK),
    "http://roads.example.org/": ("roads.example.org", "/", None, ALLOW),
    "http://example.com/de/"
    + "x/" * 50_000: ("example.com", "/de/" + "x/" * 50_000, "example.com/de/", BLOCK),
}


def make_pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def test_job_matches_hand_computed_results(spark, tmp_path):
    pages = make_pages(spark, [*EXPECTED_BY_URL, *EXPECTED_BY_URL])
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    rows = as_tuples(jobs.url_verdicts(spark, str(tmp_path)))
    assert [row[1:5] for row in sorted(rows)] == [*EXPECTED_BY_URL.values()] * 2
    assert rows == run_duckdb_query(jobs_sql.URL_VERDICTS, "pages", pages)


def test_job_matches_sql(spark, corpus_dir):
    expected = run_duckdb_query(
        jobs_sql.URL_VERDICTS, "pages", read_table(spark, corpus_dir, "pages")
    )
    assert as_tuples(jobs.url_verdicts(spark, corpus_dir)) == expected


def test_indexed_rule_lookup_matches_brute_force(cramped_spark):
    rng = random.Random(1)
    parts = ["a", "b", "ab", "B", ".", "/", "/", "?", "+", "\\"]
    addresses = [
        rng.choice(["a/", "a.b/", "ab.a?"]) + "".join(rng.choices(parts, k=8))
        for _ in range(400)
    ]

    def make_pattern(address):
        chars = list(address[rng.choice([0, 0, 2, 4]) :][:7])
        chars[rng.randrange(len(chars))] = rng.choice(["*", "^", ""])
        return rng.choice(["", "||"]) + "".join(chars)

    patterns = sorted(set(map(make_pattern, addresses[:300])))
    rules = [
        Rule(pattern, pattern, rng.choice([ALLOW, BLOCK]), rng.randrange(2))
        for pattern in patterns
    ]

    def rule_matches(rule, address):
        wildcards = {"*": ".*", "^": "([^A-Za-z0-9]|$)"}
        regex = re.compile(
            "".join(
                wildcards.get(char, re.escape(char))
                for char in rule.pattern.removeprefix("||")
            )
        )
        label_starts = [
            0,
            *(dot.end() for dot in re.finditer(r"\.", re.match("[^/?]*", address)[0])),
        ]
        return (
            any(regex.match(address, pos) for pos in label_starts)
            if rule.pattern[0] == "|"
            else regex.search(address)
        )

    rules.sort(
        key=lambda rule: (
            rule.priority,
            len(rule.pattern),
            rule.verdict == ALLOW,
            rule.name,
        ),
        reverse=True,
    )
    expected = [
        next((rule.name for rule in rules if rule_matches(rule, address)), None)
        for address in addresses
    ]
    pages = with_conflicting_columns(
        make_pages(cramped_spark, [f"x://{address}" for address in addresses])
    )
    classified = classify_urls(
        pages,
        create_rule_table(cramped_spark, rules + rules + [Rule("broken", None, BLOCK)]),
    )
    assert column(classified, "rule", "page_id") == expected and len(set(expected)) > 30
    assert preserves_other_columns(classified)


def test_candidate_rules_are_looked_up_by_rare_tokens_only(spark):
    rules = [Rule(str(i), f"||site{i}.example.com/", BLOCK) for i in range(1000)]
    addresses = spark.createDataFrame(
        [(f"site{i}.example.com/",) for i in range(0, 2000, 10)], "address string"
    )
    assert (
        find_candidate_rules(addresses, create_rule_table(spark, rules)).count() == 100
    )


@pytest.mark.parametrize("urls, verdicts", [([], []), (["http://a.net/"], [BLOCK])])
def test_uses_default_verdict_without_rules(spark, urls, verdicts):
    classified = classify_urls(
        make_pages(spark, urls), create_rule_table(spark, []), default=BLOCK
    )
    assert column(classified, "verdict", "page_id") == verdicts

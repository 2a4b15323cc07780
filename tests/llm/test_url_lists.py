"""Tests that captures are matched to the URL rules in effect at fetch time. All sites are fictional."""

import random

from postroom.llm.url_lists import apply_url_rules, build_validity_intervals
from tests.llm.corpus import assert_preserves_input_columns, with_colliding_columns
from tests.samples import make_df, rows

ENTRIES_SCHEMA = "pattern string, action string, effective_at long"
CAPTURES_SCHEMA = "n long, url string, fetched_at long"


def evaluate_captures(
    spark, captures: list[tuple], entries: list[tuple], *columns: str
) -> list[tuple]:
    captures_df = make_df(
        spark, CAPTURES_SCHEMA, [(n, *capture) for n, capture in enumerate(captures)]
    )
    result = apply_url_rules(captures_df, make_df(spark, ENTRIES_SCHEMA, entries))
    return [row[1:] for row in rows(result, "n", *columns)]


def reference_verdict(host: str, path: str, fetched_at, entries: list[tuple]) -> tuple:
    """Replay entries up to `fetched_at` and return the most specific match as (pattern, action)."""
    state = {}
    precedence = ["delist", "allow", "block"].index
    for pattern, action, effective_at in sorted(
        entries, key=lambda e: (e[2], precedence(e[1]))
    ):
        if effective_at <= fetched_at:
            state[pattern] = action
    matches = []
    for pattern, action in state.items():
        domain, slash, prefix = pattern.partition("/")
        is_match = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
            f"{slash}{prefix}/"
        )
        if is_match and action != "delist":
            matches.append((len(domain), len(prefix), pattern, action))
    return max(matches, default=(0, 0, None, None))[2:]


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("a.example", "block", 10),
        ("a.example", "block", 10),
        ("HTTP://A.Example./", "delist", 20),
        ("a.example", "allow", 30),
        ("a.example", "BLOCK", 30),
        ("b.example/Ads/", "allow", 5),
        ("b.example", "block", None),
        ("b.example", "frown", 1),
        ("b.example", None, 1),
        (None, "block", 1),
        ("", "block", 1),
    ]
    assert rows(build_validity_intervals(make_df(spark, ENTRIES_SCHEMA, entries))) == [
        ("a.example", "block", 10, 20),
        ("a.example", "block", 30, None),
        ("b.example/Ads", "allow", 5, None),
    ]


def test_validity_intervals_include_start_and_exclude_end(spark):
    entries = [
        ("a.example", "block", 10),
        ("a.example", "delist", 20),
        ("b.example", "block", 10),
    ]
    captures = [
        ("http://a.example/", fetched_at) for fetched_at in (9, 10, 19, 19, 20, None)
    ]
    actual = evaluate_captures(
        spark, [*captures, ("http://b.example", None)], entries, "kept"
    )
    assert [kept for kept, in actual] == [True, False, False, False, True, True, False]


def test_most_specific_rule_applies_after_url_normalization(spark):
    entries = [
        ("a.example", "block", 0),
        ("a.example/docs", "allow", 0),
        ("good.a.example", "allow", 0),
        ("good.a.example/ads", "block", 0),
        ("3.4", "block", 0),
        ("[::1]", "block", 0),
    ]
    cases = {
        "HTTPS://user:pw@Deep.Sub.A.EXAMPLE.:8080/x?q=/docs#/docs": (
            "a.example",
            False,
        ),
        " a.example ": ("a.example", False),
        "//a.example//docs/page": ("a.example/docs", True),
        "http://a.example/docs2": ("a.example", False),
        "http://a.example/Docs": ("a.example", False),
        "http://good.a.example/docs": ("good.a.example", True),
        "http://good.a.example/ads" + "/x" * 50_000: ("good.a.example/ads", False),
        "http://" + "x." * 50_000 + "a.example": ("a.example", False),
        "http://good.a.example@a.example/": ("a.example", False),
        "http://nota.example/a.example": (None, True),
        "http://1.2.3.4/": (None, True),
        "http://[::1]:80/": ("[::1]", False),
        "http:///no-host": (None, False),
        "not a url": (None, False),
        "": (None, False),
        None: (None, False),
    }
    actual = evaluate_captures(
        spark, [(url, 1) for url in cases], entries, "pattern", "kept"
    )
    assert actual == list(cases.values())


def test_skewed_host_with_long_history_matches_reference(spark, as_if_huge):
    rng = random.Random(0)
    hosts = ["hot.example"] * 3 + ["x.hot.example", "cold.example"]
    paths = ["", "/a", "/a/b", "/c"]
    actions = ["block", "allow", "delist"]
    entries = [
        (
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(actions),
            rng.randrange(5, 60),
        )
        for _ in range(150)
    ]
    fetches = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(65)) for _ in range(400)
    ]
    captures = [
        (f"https://{host}{path}", fetched_at) for host, path, fetched_at in fetches
    ]
    expected = [reference_verdict(*fetch, entries) for fetch in fetches]
    assert evaluate_captures(spark, captures, entries, "pattern", "action") == expected


def test_handles_empty_inputs_and_preserves_extra_columns(spark):
    assert evaluate_captures(spark, [("http://a.example", 1)], [], "kept") == [(True,)]
    entries = make_df(spark, ENTRIES_SCHEMA, [("a.example", "block", 0)])
    assert rows(apply_url_rules(make_df(spark, CAPTURES_SCHEMA, []), entries)) == []
    result = apply_url_rules(
        with_colliding_columns(make_df(spark, CAPTURES_SCHEMA, [(1, "a.example", 1)])),
        entries,
    )
    assert_preserves_input_columns(result, "pattern", "kept")
    assert rows(result, "kept") == [(False,)]

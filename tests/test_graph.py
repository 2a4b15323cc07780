"""Tests that compare graph algorithms with brute-force results on adversarial graphs."""

from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest

from postroom.catalog import render_sql
from postroom.graph import audiences, identities, queries, replies
from postroom.graph.contraction import detect_communities, connected_components
from postroom.scale.scratch import new_scratch_path
from postroom.schemas import FETCHED_MESSAGES_SCHEMA
from tests.quality import modularity, fetch_one_row
from tests.samples import (
    assert_same_rows,
    create_duckdb_connection,
    email,
    enriched,
    fetch,
    make_df,
    rows,
)


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(node, node + 1) for node in range(999)]
    star = [(2999, leaf) for leaf in range(2000, 2999)]
    edges = make_df(spark, "a int, b int", [*chain, *star, (5001, 5000), (5000, 5001)])
    sizes = {0: 1000, 2000: 1000, 5000: 2}
    expected = [
        (min_id + n, min_id, size)
        for min_id, size in sizes.items()
        for n in range(size)
    ]
    assert rows(connected_components(edges)) == expected


def test_loosely_connected_cliques_form_separate_communities(spark):
    cliques = [range(start, start + 6) for start in range(0, 40, 10)]
    clique_edges = [(a, b, 5) for clique in cliques for a, b in combinations(clique, 2)]
    edges = make_df(
        spark, "a int, b int, weight int", [*clique_edges, (5, 10, 1), (15, 20, 1)]
    )
    assert rows(detect_communities(edges)) == [
        (node, clique[0], 6) for clique in cliques for node in clique
    ]


def test_increasing_weight_chain_converges_and_cleans_up_scratch_files(spark):
    edges = [(node, node + 1, node + 2) for node in range(499)]
    scratch_dir = Path(urlparse(new_scratch_path(spark)).path).parent
    paths_before = set(scratch_dir.iterdir())
    result = detect_communities(make_df(spark, "a int, b int, weight int", edges))
    membership = dict(rows(result, "node", "group_id"))
    total_weight = sum(weight for *_, weight in edges)
    strengths = Counter()
    for a, b, weight in edges:
        strengths[membership[a]] += weight
        strengths[membership[b]] += weight
    internal_weight = sum(
        weight for a, b, weight in edges if membership[a] == membership[b]
    )
    assert (
        internal_weight / total_weight
        - sum((s / (2 * total_weight)) ** 2 for s in strengths.values())
        > 0.88
    )
    assert len(set(scratch_dir.iterdir()) - paths_before) == 1


def assert_well_formed_communities(db):
    violations_sql = f"""
        SELECT count(*) FROM (
            SELECT 1 FROM result FULL JOIN ({render_sql("contact_components")}) USING (address)
            GROUP BY community_id, community_size
            HAVING count(DISTINCT component_id) != 1 OR community_size != count(*)
                OR community_id IS DISTINCT FROM min(address)
        )
    """
    assert fetch_one_row(db, violations_sql) == (0,)


def test_communities_cover_every_contact_in_edge_case_snapshot(spark, awkward):
    assert_well_formed_communities(
        create_duckdb_connection(awkward, queries.contact_communities(spark, awkward))
    )


def test_communities_have_high_modularity_and_are_deterministic(
    spark, archive, request
):
    result = queries.contact_communities(spark, archive)
    db = create_duckdb_connection(archive, result)
    assert modularity(db) > 0.75
    assert_well_formed_communities(db)
    request.getfixturevalue("as_if_huge")
    assert rows(queries.contact_communities(spark, archive)) == rows(result)


def test_pagerank_matches_power_iteration(spark, awkward, as_if_huge):
    edges = [
        edge[:3]
        for edge in create_duckdb_connection(awkward)
        .sql(render_sql("directed_links"))
        .fetchall()
    ]
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    nodes = {node for edge in edges for node in edge[:2]}
    assert nodes - out_weights.keys()
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        contribs = dict.fromkeys(
            nodes, sum(scores[n] for n in nodes - out_weights.keys()) / len(nodes)
        )
        for source, target, weight in edges:
            contribs[target] += scores[source] * weight / out_weights[source]
        scores = {node: 0.15 / len(nodes) + 0.85 * contribs[node] for node in nodes}
    assert_same_rows(
        rows(queries.contact_pagerank(spark, awkward)), list(scores.items())
    )


def test_reply_trees_resolve_deep_chains_and_leave_cycles_unresolved(spark):
    parents = {f"c{n}": f"c{n - 1}" for n in range(130)}
    parents |= {"self": "self", "x": "y", "y": "z", "z": "x", "tail": "x"}
    fetches = [
        fetch(fetch_id, msg_id, Message_ID=f"<{msg_id}>", In_Reply_To=f"<{parent}>")
        for fetch_id, (msg_id, parent) in enumerate(parents.items())
    ]
    trees = replies.build_reply_trees(make_df(spark, FETCHED_MESSAGES_SCHEMA, fetches))
    actual = {row[0]: row[1:] for row in rows(trees)}
    expected = {msg_id: (parent, None, None) for msg_id, parent in parents.items()}
    expected |= {f"c{n}": (f"c{n - 1}" if n else None, "c0", n) for n in range(130)}
    assert actual == expected


@pytest.mark.parametrize("percent", [50, 70])
@pytest.mark.parametrize(("crowd", "recall"), [(1000, 1), (0, 0.9)])
def test_finds_similar_senders(spark, monkeypatch, percent, crowd, recall):
    monkeypatch.setattr(audiences, "ROWS_PER_SLICE", 4)
    monkeypatch.setattr(audiences, "CROWD", crowd)
    rng = Random(percent)
    sizes = [rng.randint(3, 11) for _ in range(120)]
    sender_mailboxes = {
        f"s{n:03}@x": {0, *rng.sample(range(16), size)} for n, size in enumerate(sizes)
    }
    sender_mailboxes |= {f"twin{n}@x": set(range(5)) for n in range(10)}
    emails = [
        email(
            f"{sender}{mailbox}",
            sender,
            raw_delivered_to=f"box{mailbox}+{sender[:4]}@home.example",
        )
        for sender, mailboxes in sender_mailboxes.items()
        for mailbox in mailboxes
    ]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sender_mailboxes.items(), 2)
        if min(len(x), len(y)) >= 5 and 100 * len(x & y) >= percent * len(x | y)
    ]
    actual = rows(audiences.find_similar_senders(enriched(spark, emails), percent))
    assert {pair for pair in expected if pair[3] == 1} <= set(actual) <= set(expected)
    assert len(actual) == len(set(actual)) >= recall * len(expected)


def test_candidate_count_is_bounded_when_many_senders_share_few_mailboxes(spark):
    # Blocking on a single rare mailbox would generate about 250,000 candidate pairs.
    rng = Random(0)
    member_rows = [
        (f"s{n}", f"b{b}", 10) for n in range(2000) for b in rng.sample(range(200), 10)
    ]
    members = make_df(spark, "audience string, mailbox string, size long", member_rows)
    assert audiences._generate_candidate_pairs(members, 50).count() < 25_000


def test_mailboxes_shared_by_all_senders_produce_no_pairs(spark):
    # Comparing all of these senders would generate five billion candidate pairs.
    emails = spark.range(100_000).selectExpr(
        "id || '@x' AS from_addr",
        "concat_ws(',', 'a@h,b@h,c@h', id || '@h', id || '@g') AS delivered_to",
    )
    assert audiences.find_similar_senders(emails).isEmpty()


def test_identity_resolution_requires_more_than_a_name_match(spark):
    # All contacts are synthetic, including the impersonators.
    from_to_pairs = [
        ("Ann Lee <ann.lee@work.example>", "pal@home.example"),
        ('"Lee, Ann" <alee77@post.example>', "pal@home.example"),
        ("pal@home.example", "ann.lee@work.example, alee77@post.example"),
        ("ann.lee@lab.work.example (Ann Lee)", "alee77+shop@post.example"),
        ("Ann Lee <ann.lee@elsewhere.example>", "pal@home.example"),
        ("Ann Lee <lee2@post.example>", None),
        ("Acme News <news@mail.acme.co.test>", None),
        ("Acme Billing <billing@acme.co.test>", None),
        ("Acme News <news@acne.co.test>", None),
        ("Acme News <news@acme-deals.co.test>", None),
        ("Ann Lee <ann.lee@broken.example", ""),
        ("Acme <pal@home.example>, news@acne.co.test", "Team:;"),
        (None, None),
    ]
    emails = [email(str(i), *pair) for i, pair in enumerate(from_to_pairs)]
    emails.append(email("forged", "Acme <prize@acme.co.test>", label_ids="SPAM"))
    groups = defaultdict(list)
    for address, identity, size, _ in rows(
        identities.resolve_contact_identities(enriched(spark, emails))
    ):
        groups[identity, size].append(address)
    assert sum(size for _, size in groups) == 12
    assert {
        identity: group for (identity, size), group in groups.items() if size > 1
    } == {
        "alee77+shop@post.example": [
            "alee77+shop@post.example",
            "alee77@post.example",
            "ann.lee@lab.work.example",
            "ann.lee@work.example",
        ],
        "billing@acme.co.test": ["billing@acme.co.test", "news@mail.acme.co.test"],
    }

"""Tests for the conversation trie against a brute-force reference. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from hazecast.llm import conversation_trie
from hazecast.llm.conversation_trie import build_prefix_trie, summarise_trie
from hazecast.session import create_local_df
from tests.llm.corpora import with_clashing_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_trie(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, members):
        children[node[:-1]].add(node)

    def get_subtree(node: tuple) -> list[tuple]:
        return [
            node,
            *(
                descendant
                for child in children[node]
                for descendant in get_subtree(child)
            ),
        ]

    def summarise_node(node: tuple) -> tuple:
        ids, subtree = members[node], get_subtree(node)
        terminal_ids = ",".join(
            str(cid) for cid in ids if len(conversations[cid]) == len(node)
        )
        return (
            ids[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(ids),
            len(children[node]),
            sum(not children[path] for path in subtree),
            sum(
                (len(members[path]) - 1) * len(path[-1][1].encode())
                for path in subtree
                if path
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return Counter(map(summarise_node, list(members)))


def generate_conversations(
    count: int, max_turns: int
) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(count)
    turns = [
        ("user", "hello"),
        ("assistant", "hello"),
        ("user", "héllo"),
        ("userh", "ello"),
    ]
    return {
        conv_id: rng.choices(turns, (9, 2, 1, 1), k=rng.randint(0, max_turns))
        for conv_id in rng.sample(range(-50, 20 * count), count)
    }


def build_trie(spark, conversations, **options):
    rows = [
        (c, 3 * n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    ids_df = create_local_df(
        spark, [(conv_id,) for conv_id in conversations] * 2, "conv_id long"
    )
    turns_df = with_clashing_columns(create_local_df(spark, rows, TURNS_SCHEMA))
    return build_prefix_trie(
        turns_df.selectExpr("*", "1 AS depth", "2 AS path"), ids_df, **options
    )


def summary(trie) -> Counter:
    return Counter(map(tuple, summarise_trie(trie).collect()))


@pytest.mark.parametrize("band_turns", [4096, 3])
def test_trie_matches_brute_force(spark, band_turns):
    conversations = generate_conversations(300, 9)
    actual = summary(build_trie(spark, conversations, band_turns=band_turns))
    assert actual == brute_force_trie(conversations)


def test_merges_range_partition_boundaries_over_multiple_rounds(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "_RANGE_BYTES", 4096)
    conversations = generate_conversations(1500, 7)
    assert summary(build_trie(spark, conversations, band_turns=8)) == brute_force_trie(
        conversations
    )


def test_handles_skew_from_duplicate_and_long_conversations(spark, segmented):
    conversations = generate_conversations(40, 4)
    conversations |= {
        n: [("user", "hello"), ("assistant", "hi")] for n in range(1000, 4000)
    }
    conversations[900] = [("user", str(n % 7)) for n in range(130)]
    conversations[901] = conversations[900][:64]
    trie = build_trie(spark, conversations, band_turns=64)
    assert summary(trie) == brute_force_trie(conversations)
    assert max(len(row.conv_ids) for row in trie.endings.collect()) <= 1024


def test_handles_nulls_ties_duplicate_rows_and_long_texts(spark):
    long_text = "ø" * 500_000
    rows = [
        (1, None, None, None),
        (1, 0, "user", long_text),
        (2, 5, "", ""),
        (2, 6, "user", long_text),
    ]
    rows += [(3, 0, "user", "a"), (3, 0, "user", "a"), (None, 0, "user", "lost")]
    expected = {1: [("", ""), ("user", long_text)], 3: [("user", "a")] * 2}
    actual = summary(build_prefix_trie(create_local_df(spark, rows, TURNS_SCHEMA)))
    assert actual == brute_force_trie(expected | {2: expected[1]})

    tied_rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    nodes_df = build_prefix_trie(create_local_df(spark, tied_rows, TURNS_SCHEMA)).nodes
    assert [row.n_convs for row in nodes_df.collect()] == [2, 2, 2]


def test_root_exists_only_when_there_are_conversations(spark):
    assert not summary(build_trie(spark, {}))
    assert summary(build_trie(spark, {7: [], 10: []})) == brute_force_trie(
        {7: [], 10: []}
    )

"""Round-trip tests for storing conversations as a prefix trie. All chat turns are synthetic."""

from hazecast.llm.conversation_trie import build_prefix_trie
from hazecast.llm.shared_turns import restore_conversations, deduplicate_turns
from hazecast.operators.hot_keys import TASK_ROWS_SETTING
from hazecast.session import create_local_df
from tests.builders import settings
from tests.llm.corpora import with_clashing_columns
from tests.llm.test_conversation_trie import TURNS_SCHEMA, generate_conversations


def collect_restored_turns(deduplicated) -> list[tuple]:
    return sorted(map(tuple, restore_conversations(deduplicated).collect()))


def test_round_trip_is_lossless_and_savings_match_trie(spark):
    conversations = generate_conversations(120, 9)
    conversations |= {
        n: [("user", "hello"), ("assistant", "hi")] for n in range(5000, 5400)
    }
    rows = sorted(
        (conv_id, n, *turn)
        for conv_id, conv_turns in conversations.items()
        for n, turn in enumerate(conv_turns)
    )
    turns = with_clashing_columns(
        create_local_df(spark, rows, TURNS_SCHEMA)
    ).selectExpr("*", "1 AS node")
    trie = build_prefix_trie(turns)
    deduplicated = deduplicate_turns(turns, trie)

    stored_turns = deduplicated.turns.collect()
    saved_bytes = sum(len(row[3].encode()) for row in rows) - sum(
        len(row.text.encode()) for row in stored_turns
    )
    assert saved_bytes == trie.nodes.where("depth = 0").first().saved_tokens
    assert sum(row.n_convs for row in stored_turns) == len(rows)
    with settings(spark, {TASK_ROWS_SETTING: "200"}):
        assert collect_restored_turns(deduplicated) == rows


def test_handles_nulls_duplicates_long_texts_and_filtered_conversations(spark):
    long_text = "ø" * 300_000
    rows = [(1, None, None, None), (1, 7, "user", long_text), (None, 0, "user", "lost")]
    turns = create_local_df(spark, rows + [(2, 0, "user", "a")] * 2, TURNS_SCHEMA)
    empty_conversations = create_local_df(spark, [(3,)], "conv_id long")
    deduplicated = deduplicate_turns(
        turns, build_prefix_trie(turns, empty_conversations)
    )
    repeated_turns = [(2, 0, "user", "a"), (2, 1, "user", "a")]
    assert collect_restored_turns(deduplicated) == [
        (1, 0, "", ""),
        (1, 1, "user", long_text),
        *repeated_turns,
    ]
    assert (
        collect_restored_turns(
            deduplicated._replace(ends=deduplicated.ends.where("conv_id > 1"))
        )
        == repeated_turns
    )


def test_empty_input_returns_no_rows(spark):
    turns = create_local_df(spark, [], TURNS_SCHEMA)
    assert not collect_restored_turns(
        deduplicate_turns(turns, build_prefix_trie(turns))
    )

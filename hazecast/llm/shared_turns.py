"""Deduplicate shared conversation prefixes with a trie, and restore the original conversations.

Restoration finds the ancestors of each conversation's last node by pointer doubling, so the number
of joins is logarithmic in the maximum depth. Conversations with the same last node share one path.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from hazecast.llm.conversation_trie import PrefixTrie, number_steps, add_step_digests
from hazecast.llm.tables import stored
from hazecast.operators.hot_keys import look_up
from hazecast.operators.series import Series
from hazecast.scratch import materialize_result


class DeduplicatedTurns(NamedTuple):
    """Deduplicated conversations, as two tables that can be written to any storage.

    ``turns`` has each non-root ``node`` with its ``parent``, ``depth``, ``role``, ``text`` and
    ``n_convs``, which is its training weight. ``ends`` maps each ``conv_id`` to its last ``node``.
    """

    turns: DataFrame
    ends: DataFrame


def deduplicate_turns(turns: DataFrame, trie: PrefixTrie) -> DeduplicatedTurns:
    """Join the text of ``turns`` to their ``trie``. Edge cases follow ``build_prefix_trie``."""

    def build() -> DataFrame:
        steps = stored(
            trie.nodes.join(number_steps(turns), ["conv_id", "depth"]), "node-steps"
        )
        texts = (
            add_step_digests(turns)
            .select("step", "role", "text")
            .dropDuplicates(["step"])
        )
        with_text = look_up(steps, texts, ["step"])
        return with_text.select("node", "parent", "depth", "role", "text", "n_convs")

    ends = trie.endings.selectExpr("explode(conv_ids) AS conv_id", "node")
    return DeduplicatedTurns(
        materialize_result(turns.sparkSession, "shared-turns", build), ends
    )


def restore_conversations(deduplicated: DeduplicatedTurns) -> DataFrame:
    """Return ``conv_id``, zero-based ``turn``, ``role`` and ``text`` for each conversation turn.

    Only conversations in ``deduplicated.ends`` are restored, so filter it to select a subset. Null
    roles and texts become empty strings, and a conversation without turns produces no rows.
    """

    def build() -> DataFrame:
        edges = deduplicated.turns.select("node", "parent", "depth")
        last_nodes = edges.join(
            deduplicated.ends.select("node").distinct(), "node", "semi"
        )
        paths = stored(last_nodes.selectExpr("node AS last", "node", "depth"), "paths")
        (max_depth,) = paths.selectExpr("coalesce(max(depth), 0)").first()
        jumps, stride = edges, 1
        while stride < max_depth:
            if stride > 1:
                next_jumps = jumps.selectExpr("node AS parent", "parent AS further")
                doubled = look_up(
                    jumps.where(f"depth > {stride}"), next_jumps, ["parent"]
                )
                jumps = stored(
                    doubled.selectExpr("node", "further AS parent", "depth"), "jumps"
                )
            ancestors = look_up(
                paths.where(f"depth > {stride}"), jumps.drop("depth"), ["node"]
            )
            ancestors = ancestors.selectExpr(
                "last", "parent AS node", f"depth - {stride} AS depth"
            )
            paths = paths.union(stored(ancestors, "paths"))
            stride = 2 * stride

        ends = Series.of(
            deduplicated.ends.selectExpr("conv_id", "node AS last"),
            ["last"],
            ["conv_id"],
        )
        conv_nodes = stored(
            ends.join(paths).select("conv_id", "depth", "node"), "places"
        )
        with_text = look_up(
            conv_nodes, deduplicated.turns.select("node", "role", "text"), ["node"]
        )
        return with_text.selectExpr("conv_id", "depth - 1 AS turn", "role", "text")

    return materialize_result(deduplicated.turns.sparkSession, "conversations", build)

"""Test conversation repair against an exhaustive search over edits. All chat turns are synthetic."""

import hashlib
import itertools
import random
import re

import pytest

from snagmill.llm import edit_paths
from snagmill.llm.conversations import repair_conversations
from tests.llm.corpus import to_multiset, documents

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
WHITESPACE = " \t\n\v\f\r"


def min_cost_repair(turns):
    """Return the cheapest (cost, audit, rows) for (role, text, fault) turns by searching all valid role sequences."""

    def prune(paths):
        best = {}
        for cost, audit, rows in sorted(paths, reverse=True):
            role_sequence = "".join(role[:1] or "?" for role, _ in rows)
            if re.fullmatch("s?(ua)*u?", role_sequence):
                best[role_sequence, len(audit)] = cost, audit, rows
        return list(best.values())

    def expand_insertions(paths):
        for _ in range(3):
            extended = [
                (cost + 2, audit + "I", [*rows, (new_role, "")])
                for cost, audit, rows in paths
                for new_role in ("user", "assistant")
            ]
            paths = prune(paths + extended)
        return paths

    paths = expand_insertions([(0, "", [])])
    for role, text, fault in turns:
        edits = [(3, "D", [])]
        if fault not in ("blank", "duplicate"):
            penalty = fault == "truncated"
            edits += [
                (penalty, "K", [(role, text)]),
                *[
                    (2 + penalty, "R", [(new_role, text)])
                    for new_role in ("user", "assistant")
                ],
            ]
        paths = expand_insertions(
            [
                (cost + op_cost, audit + op, rows + op_rows)
                for cost, audit, rows in paths
                for op_cost, op, op_rows in edits
            ]
        )
    return min(
        path
        for path in paths
        if re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in path[2]))
    )


def reference_report(rows):
    """Return the expected report row (without its ID) and repaired turns for one conversation's (turn, role, text)."""
    rows = sorted(
        ((turn, role or "", text or "") for turn, role, text in rows),
        key=lambda r: (r[0] is not None, r),
    )
    turns, seen = [], set()
    for _, role, text in rows:
        last_char = text.strip(WHITESPACE)[-1:]
        fault = (
            "blank"
            if not last_char
            else (
                "duplicate"
                if (role, text) in seen
                else "" if last_char in ".!?" else "truncated"
            )
        )
        seen.add((role, text))
        turns.append((role, text, fault))
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    gap_count = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = [
        sum(fault == name for _, _, fault in turns)
        for name in ("blank", "duplicate", "truncated")
    ]
    invalid_transitions = sum(
        prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
        for prev, curr in itertools.pairwise(turns)
    )
    cost, audit, repaired = min_cost_repair(turns)
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return (
        gap_count,
        *fault_counts,
        invalid_transitions,
        cost,
        audit,
        digest,
    ), repaired


def random_turns(rng, count):
    roles = ["user", "assistant"] * 4 + [
        "system",
        "tool",
        "agent",
        "User",
        "",
        None,
        "😀",
    ]
    texts = [
        None,
        "",
        WHITESPACE,
        "Again.",
        "Again.",
        "cut off",
        "Really?\n\v\f",
        "no-break.\xa0",
    ]
    return [
        (
            rng.choice([index] * 6 + [None, 3, 2 * index]),
            rng.choice(roles),
            rng.choice(texts + [f"T{index}!"] * 12),
        )
        for index in range(count)
    ]


def test_solver_matches_brute_force_for_all_short_conversations():
    turn_types = [
        (role, fault)
        for role in ("system", "user", "assistant", "?")
        for fault in ("none", "truncated")
    ]
    for length in range(1, 4):
        for turns in itertools.product([*turn_types, ("user", "blank")], repeat=length):
            cost, edits = edit_paths.find_min_cost_edits(
                "".join(role[0] + fault[0] for role, fault in turns)
            )
            expected = min_cost_repair([(role, "", fault) for role, fault in turns])
            assert (cost, "".join(edit.letter for edit in edits)) == expected[:2], turns


def test_repairs_match_hand_computed_results(spark):
    rows = [
        *[
            (1, 0, "system", "Be brief."),
            (1, 1, "user", "Hi!"),
            (1, 2, "assistant", "Hello."),
        ],
        *[(2, 0, "user", "One?"), (2, 4, "user", "Two?")],
        *[(3, 0, "assistant", "Unasked")],
        *[(4, 0, "user", "Hi."), (4, 0, "user", "Hi."), (4, 1, "assistant", " ")],
        *[(5, 0, "system", "Alone.")],
    ]
    repair = repair_conversations(documents(spark, rows, SCHEMA))
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in (1, 2, 3, 4, 5, 6, 6)], "conv_id bigint"
    )
    report = sorted(repair.report(conv_ids_df).collect())
    assert [row[:-1] for row in report] == [
        (1, 0, 0, 0, 0, 0, 0, "KKK"),
        (2, 3, 0, 0, 0, 1, 2, "KR"),
        (3, 0, 0, 0, 1, 0, 3, "D"),
        (4, 0, 1, 1, 0, 1, 8, "KDDI"),
        (5, 0, 0, 0, 0, 0, 3, "D"),
        (6, 0, 0, 0, 0, 0, 0, ""),
    ]
    assert (
        report[3].repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:").hexdigest()
    )
    assert (
        report[4].repaired_sha256
        == report[5].repaired_sha256
        == hashlib.sha256().hexdigest()
    )
    assert sorted(map(tuple, repair.turns().filter("conv_id IN (2, 4)").collect())) == [
        (2, 0, "user", "One?", "K", 0),
        (2, 1, "assistant", "Two?", "R", 4),
        (4, 0, "user", "Hi.", "K", 0),
        (4, 1, "assistant", "", "I", None),
    ]


@pytest.mark.parametrize("segment_turns", [512, 4])
def test_malformed_conversations_match_brute_force_regardless_of_segment_size(
    spark, segment_turns
):
    rng = random.Random(11)
    conversations = {
        conv_id: random_turns(rng, rng.choice([1, 2, 3, 5, 8]))
        for conv_id in [None, *range(50)]
    }
    conversations |= {conv_id: random_turns(rng, 18) for conv_id in (50, 51)}
    conversations[60] = [
        (0, "user", "long " * 200_000 + "."),
        (1, "assistant", "So it is."),
    ] * 3
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    rng.shuffle(rows)
    repair = repair_conversations(documents(spark, rows, SCHEMA), segment_turns)
    expected = {
        conv_id: reference_report(turns) for conv_id, turns in conversations.items()
    }
    assert {row[0]: row[1:] for row in repair.report().collect()} == {
        conv_id: result[0] for conv_id, result in expected.items()
    }
    expected_turns = {
        (conv_id, index, *turn): 1
        for conv_id, result in expected.items()
        for index, turn in enumerate(result[1])
    }
    assert (
        to_multiset(repair.turns(), "conv_id", "turn", "role", "text") == expected_turns
    )


def test_long_conversation_is_repaired_in_bounded_segments(spark):
    turns_df = spark.range(6_000).selectExpr(
        "7L AS conv_id",
        "IF(id % 3 = 0, 5, id) AS turn",
        "IF(pmod(hash(id), 5) < 3, 'user', 'assistant') AS role",
        "IF(id % 3 = 0, 'Same.', id || IF(id % 7 = 0, '', '.')) AS text",
    )
    segmented = repair_conversations(turns_df, segment_turns=100)
    assert segmented.split.count() == 60 and segmented.whole.isEmpty()
    assert (
        segmented.report().collect()
        == repair_conversations(turns_df, segment_turns=6_000).report().collect()
    )


def test_empty_input_returns_no_rows(spark):
    repair = repair_conversations(documents(spark, [], SCHEMA))
    assert repair.report().isEmpty() and repair.turns().isEmpty()

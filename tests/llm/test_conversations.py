"""Repair of conversations. All turns are made up for the tests."""

import random
from collections import defaultdict

import pytest

from geotally.llm.conversations import conversation_digests, repair_conversations
from tests.llm.plain_repair import expected

SCHEMA = "conv_id long, turn long, role string, text string, key string, place int"


def made_up_turns():
    rng, rows = random.Random(4), []
    texts = ["Yes.", "No!", "Why?", "and then", "", " \t", "Fine. ", "a.b", "."]
    for conv_id in range(150):
        for turn in range(rng.randint(1, 14)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""])
            rows.append((conv_id, None if turn == 0 and conv_id % 5 == 0 else turn + turn // 9, role, rng.choice([*texts, f"Turn {turn}."])))
    # Long conversations: one sound, one whose turns are all cut off, one of a single text.
    for turn in range(200):
        role = ("user", "assistant")[turn % 2]
        rows += [(900, turn, role, f"Number {turn}."), (901, turn, role, f"number {turn}"), (902, turn, "user", "Again."), (903, 0, role, "Copy.")]
    return rows


def results(spark, rows, **options):
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found, repaired = repair_conversations(turns, **options)
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    nothing = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    return {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, digests.get(r.conv_id, nothing)) for r in found.collect()}


@pytest.mark.parametrize("chunk_turns", [1, 7, 4096])
def test_chunks_of_any_size_give_the_cheapest_repair(spark, chunk_turns):
    rows = made_up_turns()
    by_id = defaultdict(list)
    for conv_id, *turn in rows:
        by_id[conv_id].append(tuple(turn))
    found = results(spark, rows, chunk_turns=chunk_turns)
    assert found.keys() == by_id.keys()
    for conv_id, turns in by_id.items():
        # Equal numbers occur only in 903, where every order gives two texts and their copies.
        if conv_id != 903:
            assert found[conv_id] == expected(sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0))), conv_id
    assert found[903][2] == 198 and found[903][5] >= 2 * 198


def test_missing_values(spark):
    rows = [(None, 1, "user", "Lost."), (1, None, None, None), (2, 5, "user", None), (3, 1, "user", "Hi."), (3, 2, None, "Hello.")]
    found = results(spark, rows)
    assert found.keys() == {1, 2, 3}
    assert [v[6] for _, v in sorted(found.items())] == ["D", "D", "KR"]
    assert results(spark, []) == {}

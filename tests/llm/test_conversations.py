"""Repairs of transcripts against a search over all edits. All turns are made up for these tests."""

import hashlib
import random
from functools import cache

from tillstar.llm.conversations import block_table, find_repairs, repair_digests, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def cheapest(turns):
    """(cost, edits) of turns given as (role initial, has to go, truncated)."""
    @cache
    def best(i, before, inserted):
        """Of the turns from i on, after a turn with initial ``before`` ('' at the start)."""
        found = [(0, "")] if i == len(turns) and before in ("", "a") else []
        due = "a" if before == "u" else "u"
        if inserted < 2:  # more insertions in a row never pay
            found.append((3, "I", best(i, due, inserted + 1)))
        if i < len(turns):
            initial, gone, cut = turns[i]
            found.append((4, "D", best(i + 1, before, 0)))
            if not gone:
                found.append((3 + 3 * cut, "R", best(i + 1, due, 0)))
                if initial == due or initial == "s" and before == "":
                    found.append((3 * cut, "K", best(i + 1, initial, 0)))
        return min((x[0] + x[2][0], x[1] + x[2][1]) if len(x) == 3 else x for x in found) if found else (10 ** 6, "")

    return best(0, "", 0)


def test_cheapest_edits_first_in_order():
    random.seed(5)
    for _ in range(300):
        turns = [(random.choice("suua?"), random.random() < .2, random.random() < .2) for _ in range(random.randrange(6))]
        symbols = bytes(0 if gone else 1 + 2 * "sua?".index(i) + cut for i, gone, cut in turns)
        assert block_table().repair(symbols) == cheapest(turns), turns


def test_sound_and_broken_transcripts(spark):
    rows = [(1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hi!", None), (1, 2, "assistant", "Hello.", "x"),
            (2, 0, "user", "Hi!", "x"), (2, 3, "user", "Hi!", "x"), (2, 4, "assistant", " \n", "x"),
            (3, None, "user", None, "x"), (None, 5, None, "What now", "x"),
            (4, 1, "user", "One?", "x"), (4, 1, "user", "One?", "x"), (4, 2, "assistant", "Two. ", "x")]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(7,), (1,), (1,)], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:-1] for r in repair_digests(turns, ids).collect()}
    assert got == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 0, 1, 11, "KDDI"),
                   3: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 1, 0, 4, "D"), 4: (0, 0, 1, 0, 1, 4, "KDK"),
                   7: (0, 0, 0, 0, 0, 0, "")}
    texts = {(r["conv_id"], r["turn"]): (r["role"], r["text"]) for r in repaired_turns(turns).collect()}
    assert texts[1, 0] == ("system", "Be brief.") and texts[4, 1] == ("assistant", "Two. ")
    for r in repair_digests(turns).collect():
        kept = [texts[key] for key in sorted(k for k in texts if k[0] == r["conv_id"])]
        assert r["repaired_sha256"] == hashlib.sha256("\n".join(map(":".join, kept)).encode()).hexdigest()


def test_long_transcript_and_empty_table(spark):
    n = 20_001
    turns = spark.range(n).selectExpr("1L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
                                      "concat('Turn ', id, '.') AS text", "'' AS audit")
    found = find_repairs(turns).first()
    assert (found["cost"], found["audit"]) == (3, "K" * n + "I")
    assert repaired_turns(turns).count() == n + 1
    assert find_repairs(turns.limit(0)).count() == repair_digests(turns.limit(0)).count() == 0

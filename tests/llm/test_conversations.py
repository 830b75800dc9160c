"""Conversation repair and chat formatting; all turns below are made up."""

import hashlib
import itertools
import random
import re
from functools import lru_cache

import pytest

from eventide.llm.chat_format import formatted_conversations, masked_text, parsed_turns
from eventide.llm.conversation_repair import cheapest_edits, conversation_audits, repaired, transcript_hashes

SCHEMA = "conv_id long, turn long, role string, text string, audit string, place int"
GOOD = re.compile(r"(s?(ua)+)?")


def every_repair(codes):
    """(cost, letters) of the cheapest repair, found by trying all edits."""

    @lru_cache(None)
    def rest(i, roles):
        # Roles only matter up to where they stand in the pattern.
        best = [(0, "")] if i == len(codes) and GOOD.fullmatch(roles) else []
        moves = []
        if i < len(codes):
            code = codes[i]
            moves.append(("D", 3, i + 1, roles))
            if code != "x":
                cut = int(code.isupper() or code == "_")
                moves.append(("K", cut, i + 1, roles + code.lower().replace("_", "-")))
                moves += [("R", 2 + cut, i + 1, roles + r) for r in "ua"]
        if len(roles) < len(codes) * 2 + 2:
            moves += [("I", 2, i, roles + r) for r in "ua"]
        for letter, cost, at, now in moves:
            if any(GOOD.fullmatch(now + end) for end in ("", "a", "ua")):
                more = rest(at, now)
                if more is not None:
                    best.append((cost + more[0], letter + more[1]))
        return min(best) if best else None

    return rest(0, "")


def test_edits_are_the_cheapest_and_first():
    short = ["".join(c) for n in range(4) for c in itertools.product("suaxUA-", repeat=n)]
    longer = ["".join(random.Random(i).choices("suaxSUA-_", k=6)) for i in range(60)]
    for codes in short + longer:
        cost, letters = every_repair(codes)
        assert cheapest_edits(codes) == (letters, cost), codes


def test_long_conversation_needs_one_pass():
    letters, cost = cheapest_edits("s" + "ua" * 500_000)
    assert letters == "K" * 1_000_001 and cost == 0


@pytest.fixture(scope="module")
def conversations(spark):
    """Repeated rows, several texts under one turn, missing values, and other columns."""
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 1, "user", "Hi."), (2, 1, "user", "Hi."), (2, 4, "user", "So"), (2, None, "tool", "data. "),
        (3, 5, None, None), (3, 6, "assistant", "\t\n"), (4, 2, "assistant", "Yes."), (4, 2, "assistant", "No."),
        (4, 3, "assistant", "x" * 200_000 + "."), (None, 1, "user", "Who?"),
    ]
    return spark.createDataFrame([(*r, "z", 7) for r in rows], SCHEMA)


def test_faults_edits_and_repaired_turns(conversations):
    audits = conversation_audits(conversations)
    found = {r.conv_id: r for r in audits.collect()}
    assert (found[1].audit, found[1].cost, found[1].gaps, found[1].illegal) == ("KKK", 0, 0, 0)
    assert (found[2].gaps, found[2].duplicate, found[2].truncated, found[2].illegal) == (2, 1, 1, 3)
    assert (found[3].blank, found[3].audit, found[3].cost) == (2, "DD", 6)
    turns = repaired(conversations, audits).collect()
    lines = {}
    for t in turns:
        lines.setdefault(t.conv_id, []).append(f"{t.role}:{t.text}")
        assert t.place == len(lines[t.conv_id])
    assert lines[1] == ["system:Be kind.", "user:Hi.", "assistant:Hello!"]
    assert lines[None] == ["user:Who?", "assistant:"]
    assert 3 not in lines
    for texts in lines.values():
        assert GOOD.fullmatch("".join(t[0] for t in texts))
    hashes = {r.conv_id: r.sha256 for r in transcript_hashes(repaired(conversations, audits)).collect()}
    assert hashes == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in lines.items()}


def test_formatted_text_reads_back(spark):
    """Control strings within texts and roles, with and without backslashes."""
    bits = ["</s>", "[INST] ", " [/INST]", "[NEXT]", "[ROLE] ", " [TEXT] ", " [/ROLE]", "<\\/s>", "[\\\\NEXT]", "\\", "[", "<", "/s>", "]", " ", "é😀", "\n", "$1"]
    pick = random.Random(3)
    rows = [
        (c, t, pick.choice(["user", "assistant", "system", "to[NEXT]ol", None]), pick.choice([None, "", "".join(pick.choices(bits, k=5))]), None, None)
        for c in range(60) for t in range(pick.randrange(1, 9))
    ]
    chats = formatted_conversations(spark.createDataFrame(rows, SCHEMA))
    read = chats.select("conv_id", parsed_turns("formatted").alias("turns"), masked_text("formatted", "loss").alias("learned"), "formatted").collect()
    for chat in read:
        want = [(r[2] or "", r[3] or "") for r in rows if r[0] == chat.conv_id]
        assert [tuple(t) for t in chat.turns] == want, chat.formatted
        assert chat.learned == "".join(text for role, text in want if role == "assistant")


def test_neighbours_of_one_role_share_a_block(conversations):
    chats = {r.conv_id: r.formatted for r in formatted_conversations(conversations).collect()}
    assert chats[1] == "[ROLE] system [TEXT] Be kind. [/ROLE][INST] Hi. [/INST] Hello!</s>"
    assert chats[4].startswith(" No.[NEXT]Yes.[NEXT]x")


def test_no_conversations(spark, conversations):
    none = conversations.where("false")
    audits = conversation_audits(none)
    assert repaired(none, audits).count() == 0 and transcript_hashes(repaired(none, audits)).count() == 0
    assert formatted_conversations(none).count() == 0

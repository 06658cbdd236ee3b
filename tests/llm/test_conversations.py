"""Conversation repair against a search over all edits; all chat turns are made up for the test."""

import hashlib
import itertools
import random
import re

import pytest

from encore.llm import conversations
from encore.llm.conversations import edits, repair_conversations, transcript_hashes

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(rows):
    """(cost, edits, repaired rows) by trying everything, for rows of (role, text, fault)."""
    best = {"": (0, "", [])}  # by the initials so far

    def insert(states):
        grown = dict(states)
        for _ in range(2):
            for roles, (cost, audit, out) in list(grown.items()):
                for role in ("user", "assistant"):
                    new = (cost + 3, audit + "I", [*out, (role, "")])
                    if roles + role[0] not in grown or new < grown[roles + role[0]]:
                        grown[roles + role[0]] = new
        return grown

    def sound_start(roles):
        return SOUND.fullmatch(roles) or SOUND.fullmatch(roles + "a") or SOUND.fullmatch(roles + "ua")

    for role, text, fault in rows:
        following = {}
        for roles, (cost, audit, out) in insert(best).items():
            options = [(roles, cost + 4, audit + "D", out)]
            if fault not in ("blank", "duplicate"):
                more = 3 if fault == "truncated" else 0
                options.append((roles + role[:1], cost + more, audit + "K", [*out, (role, text)]))
                options += [(roles + r[0], cost + more + 3, audit + "R", [*out, (r, text)]) for r in ("user", "assistant")]
            for key, *new in options:
                if sound_start(key) and (key not in following or tuple(new) < following[key]):
                    following[key] = tuple(new)
        best = following
    return min(found for roles, found in insert(best).items() if SOUND.fullmatch(roles)) if rows else (0, "", [])


def described(turns):
    """A conversation's rows of (turn, role, text) in order, with their faults and counts."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "", t[2] is not None, t[2] or ""))
    seen, rows = set(), []
    for _, role, text in turns:
        bare = (text or "").rstrip(" \t\n\x0b\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((role or " ", text, fault))
    numbers = {t for t, *_ in turns if t is not None}
    faults = [f for *_, f in rows]
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:])]
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, audit, out = cheapest(rows)
    lines = "\n".join(f"{r}:{t}" for r, t in out)
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256(lines.encode()).hexdigest() if out else None)


def test_every_short_conversation_gets_the_cheapest_edits():
    for n in range(5):
        for roles in itertools.product("suax", repeat=n):
            rows = [(r, "t", "") for r in roles]
            assert edits(bytes("suax".index(r) for r in roles))[:2] == cheapest(rows)[:2], roles


def test_faulty_conversations_get_the_cheapest_edits():
    draw = random.Random(3)
    faults = ["", "truncated", "blank", "duplicate"]
    for _ in range(400):
        rows = [(draw.choice("suuaaax"), "t", draw.choice(["", "", "", *faults])) for _ in range(draw.randint(5, 12))]
        assert edits(bytes("suax".index(r) + 4 * faults.index(f) for r, _, f in rows))[:2] == cheapest(rows)[:2], rows


@pytest.mark.parametrize("bits", [12, 0, 1])
def test_report_and_turns(spark, monkeypatch, bits):
    """Also with conversations cut into segments of one or two rows."""
    monkeypatch.setattr(conversations, "SEGMENT_BITS", bits)
    draw = random.Random(bits)
    texts = ["Hello.", "What now?", "It ends here", "", " \n", None, "Grüße! ", "Again.", "a" * 70 + "1.", "a" * 70 + "2."]
    roles = ["system", "user", "user", "assistant", "assistant", "tool", None, "", "User"]
    chats = {c: [(draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts[:-2])) for _ in range(draw.randint(1, 12))] for c in range(60)}
    chats[60] = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(101)]
    chats[61] = [(i, "user", "The same.") for i in range(40)]
    chats[None] = [(1, "user", "Hi."), (2, "assistant", "Hi!")]
    rows = [(c, *t, "x") for c, turns in chats.items() for t in turns]
    draw.shuffle(rows)
    report, turns = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string").repartition(5))
    hashes = {r.conv_id: r.sha256 for r in transcript_hashes(turns).collect()}
    found = {r.conv_id: (*r[1:], hashes.get(r.conv_id)) for r in report.collect()}
    assert found == {c: described(t) for c, t in chats.items()}


def test_no_rows(spark):
    report, turns = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == turns.count() == transcript_hashes(turns).count() == 0

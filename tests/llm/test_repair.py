import hashlib
import random
from functools import cache

from marquee.llm.repair import Repair, repair_conversations, repair_report

SPACE = " \t\n\x0b\f\r"


def faults(turns):
    """Rows in order with their first fault."""
    rows, seen = [], set()
    for _, role, text in sorted(turns, key=lambda t: tuple((x is not None, x) for x in t)):
        text = text or ""
        bare = text.rstrip(SPACE)
        rows.append((role, text, "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    return rows


def cheapest(rows):
    """(cost, edits, repaired turns) by going through the turns from the last one, comparing whole strings."""
    @cache
    def rest(i, state, inserted=0):
        options = []
        if i == len(rows) and state in ("", "a"):
            options.append((0, "", ()))
        if inserted < 3:
            role = "assistant" if state == "u" else "user"
            cost, edits, turns = rest(i, role[0], inserted + 1)
            options.append((cost + 3, "I" + edits, (f"{role}:", *turns)))
        if i < len(rows):
            role, text, fault = rows[i]
            cost, edits, turns = rest(i + 1, state)
            options.append((cost + 4, "D" + edits, turns))
            extra = 3 * (fault == "truncated")
            allowed = {"": "su", "s": "u", "u": "a", "a": "u"}[state]
            for new, kind, price in ((role, "K", 0), ("user", "R", 3), ("assistant", "R", 3)):
                if fault not in ("blank", "duplicate") and new and new[0] in allowed:
                    cost, edits, turns = rest(i + 1, new[0])
                    options.append((cost + price + extra, kind + edits, (f"{new}:{text}", *turns)))
        return min(options, default=(10 ** 9, "", ()))

    return rest(0, "")


def expected(conversations):
    found = {}
    for conv, turns in conversations.items():
        rows, numbers = faults(turns), {t for t, _, _ in turns if t is not None}
        cost, audit, repaired = cheapest(rows)
        initials = [(role or "")[:1] for role, _, _ in rows]
        kinds = [fault for _, _, fault in rows]
        found[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                       *(kinds.count(x) for x in ("blank", "duplicate", "truncated")),
                       sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                       cost, audit, hashlib.sha256("\n".join(repaired).encode()).hexdigest())
    return found


def report(frame, conversations):
    rows = [(conv, *turn, 0) for conv, turns in conversations.items() for turn in turns]
    table = frame(rows, "conv_id long, turn long, role string, text string, place int")
    return {r[0]: tuple(r)[1:] for r in repair_report(table).collect()}


def test_made_up_conversations(frame):
    draw = random.Random(3)
    texts = ["a.", "b!", "c", "d?", "e ", "", "\n", "a. "]
    conversations = {i: [(draw.choice([*range(12), None]), draw.choice(["user", "user", "assistant", "assistant", "system", "tool", None]),
                          draw.choice(texts) + (str(draw.random()) + "." if draw.random() < 0.7 else ""))
                         for _ in range(draw.randint(1, 14))] for i in range(400)}
    assert report(frame, conversations) == expected(conversations)


def test_odd_conversations(frame):
    conversations = {
        1: [(0, "user", "Hi."), (1, "assistant", "Yes?")], 2: [(None, None, None)], 3: [(5, "system", "Be kind.")],
        4: [(0, "user", "a."), (0, "user", "a."), (9, "assistant", " ")], None: [(1, "assistant", "b.")],
        5: [(i, "user", f"{i}.") for i in range(100)], 6: [(i, "user", "same.") for i in range(100)],
        7: [(i, ("user", "assistant")[i % 2], f"{i}. " * 2000) for i in range(40)],
    }
    got = report(frame, conversations)
    assert got == expected(conversations) and got[1][5:7] == (0, "KK") and got[2][5:7] == (4, "D")
    assert report(frame, {}) == {}


def test_repaired_turns(frame):
    rows = [(1, 0, "assistant", "Hello."), (1, 1, "assistant", "Anyone?"), (1, 2, "user", "")]
    got = repair_conversations(frame(rows, "conv_id long, turn long, role string, text string")).orderBy("place").collect()
    assert [(r.kind, r.role, r.text) for r in got] == [("R", "user", "Hello."), ("K", "assistant", "Anyone?"), ("D", "user", "")]


def test_only_the_open_stretch_is_held():
    repair, waiting, written = Repair(), 0, 0
    for i in range(5000):
        written += len(repair.add(i, "ua"[i % 2], "truncated" if i % 7 == 0 else None))
        waiting = max(waiting, i + 1 - written)
    assert waiting < 20 and len(repair.finish()) < 20

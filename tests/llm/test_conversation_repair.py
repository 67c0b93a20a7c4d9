"""Repaired conversations against a search of all edits."""

import hashlib
import random
import re
from functools import lru_cache

from chairside.llm import conversation_repair as repair

# Made-up chat turns for these tests.
SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(rows):
    """Report of one conversation: the cheapest, then least audit over all sequences of edits."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for _, t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        end = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "sound" if end[0] in ".!?" else "truncated")
        seen.add((role, text))

    @lru_cache(None)
    def best(i, made, inserts):
        """Cost, audit and lines from turn ``i`` on; ``made`` is the last initial or empty."""
        options = [(0, "", ())] if i == len(rows) and made in ("", "a") else []
        follow = {"": "u", "s": "u", "u": "a", "a": "u"}[made]
        name = {"u": "user", "a": "assistant"}[follow]
        if inserts < 3:
            cost, audit, lines = best(i, follow, inserts + 1)
            options.append((cost + 3, "I" + audit, (f"{name}:", *lines)))
        if i < len(rows):
            _, role, text = rows[i]
            cost, audit, lines = best(i + 1, made, 0)
            options.append((cost + 4, "D" + audit, lines))
            if faults[i] in ("sound", "truncated"):
                extra = 3 * (faults[i] == "truncated")
                cost, audit, lines = best(i + 1, follow, 0)
                options.append((cost + 3 + extra, "R" + audit, (f"{name}:{text}", *lines)))
                own = role[:1]
                if own == follow or (own == "s" and made == ""):
                    cost, audit, lines = best(i + 1, own, 0)
                    options.append((cost + extra, "K" + audit, (f"{role}:{text}", *lines)))
        return min(options, default=(10**9, "", ()))

    cost, audit, lines = best(0, "", 0)
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()), lines


def compared(spark, rows):
    frame = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA + ", place int, audit string")
    ids = {row[0] for row in rows} | {999}
    wanted = {i: brute_force([row for row in rows if row[0] == i]) for i in ids}
    answers = repair.repair_report(frame, spark.createDataFrame([(i,) for i in ids] * 2, "conv_id long")).collect()
    assert len(answers) == len(ids)
    assert {row[0]: tuple(row[1:]) for row in answers} == {i: report for i, (report, _) in wanted.items()}
    lines = {}
    for row in sorted(repair.repaired_turns(frame).collect(), key=lambda r: r.turn):
        lines.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    assert lines == {i: list(own) for i, (_, own) in wanted.items() if own}


def invented(rng, conversations, longest):
    texts = ["Hello.", "Is it?", "No end", " ", "", None, "Fine! ", "Soé", "Yes.\n", "a\n\n"]
    return [(c, rng.choice([None, t, t, t, t, t + 3]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, "", "User"]),
             rng.choice([f"{rng.randrange(99)}.", *texts])) for c in range(conversations) for t in range(rng.randrange(1, longest))]


def test_invented_conversations(spark):
    rows = invented(random.Random(1), 150, 12)
    compared(spark, rows + rows[:20] + [(None, 1, "user", "Who?"), (None, 2, "assistant", "You.")])


def test_conversations_longer_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(repair, "BLOCK", 4)
    compared(spark, invented(random.Random(2), 12, 60))


def test_one_text_said_very_often(spark):
    rows = [(1, i, "user", "Hello?") for i in range(9000)] + [(2, 0, "user", "Hello?"), (2, 1, "assistant", "Yes.")]
    answers = {r.conv_id: r for r in repair.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (answers[1].duplicate, answers[1].illegal, answers[1].cost) == (8999, 8999, 4 * 8999 + 3)
    assert answers[1].audit == "K" + "D" * 8999 + "I" and answers[2].audit == "KK"


def test_empty_table(spark):
    assert repair.repair_report(spark.createDataFrame([], SCHEMA)).collect() == []

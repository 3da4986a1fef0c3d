"""Clusters, personal data and repaired conversations against brute force.

All texts, numbers and addresses are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re

import pytest

from starmart.llm import centroid_clustering, conversation_repair, personal_data
from starmart.session import share_package

WORDLESS = " \t\n\x0b\f\r"


def _clusters(vectors, n_clusters, rounds, scale=64.0):
    """Plain Lloyd rounds over whole numbers."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in vectors if v and len(v) == 3 and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda row: (row[0] is None, hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(), row[1]))
    centres = [v for _, v in kept[:n_clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        members = [[v for _, v in kept if nearest(v)[1] == n] for n in range(len(centres))]
        centres = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centres)]
    return sorted((str(i), nearest(v)[1], nearest(v)[0], tuple(centres[nearest(v)[1]])) for i, v in kept)


def test_clusters(spark):
    rng = random.Random(4)
    vectors = [(n, [rng.gauss(n % 4, 0.4) for _ in range(3)]) for n in range(300)]
    vectors += [(400 + n, vectors[7][1]) for n in range(30)] + [vectors[3], (None, [0.1, 0.2, 0.3])]
    vectors += [(500, None), (501, []), (502, [1.0, None, 1.0]), (503, [1.0, math.nan, 1.0]), (504, [math.inf] * 3), (505, [1.0] * 4)]
    share_package(spark)
    frame = spark.createDataFrame([(i, v, "x") for i, v in vectors], "vec_id long, embedding array<double>, cluster string").repartition(5)
    found = centroid_clustering.cluster_vectors(frame, n_components=3, n_clusters=5).collect()
    assert sorted((str(r["vec_id"]), r["cluster"], r["distance"], tuple(r["centroid"])) for r in found) == _clusters(vectors, 5, 3)
    assert {r["inertia"] for r in found} == {sum(r["distance"] for r in found)}
    for r in found:
        assert r["cluster_inertia"] == sum(x["distance"] for x in found if x["cluster"] == r["cluster"])
    assert centroid_clustering.cluster_vectors(frame.limit(0), n_components=3).count() == 0
    few = centroid_clustering.cluster_vectors(frame.where("vec_id < 3"), n_components=3)
    assert sorted(r["cluster"] for r in few.collect()) == [0, 1, 2]


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _plain_spans(text):
    rules = {
        "email": lambda v, d: True,
        "ip": lambda v, d: all(int(part) <= 255 for part in v.split(".")),
        "card": lambda v, d: 13 <= len(d) <= 19 and _luhn(d),
        "phone": lambda v, d: 9 <= len(d) <= 15,
    }
    return [
        (kind, *m.span())
        for kind, pattern in PLAIN.items()
        for m in re.finditer(pattern, text)
        if rules[kind](m.group(), re.sub("[^0-9]", "", m.group()))
    ]


def test_personal_data_matches_the_plain_patterns(spark):
    rng = random.Random(8)
    parts = ["a.b@c.de", "x@y", "@", "_", "é", "1.2.3.4", "999.1.1.1", ".", "4111 1111 1111 1111", "4111111111111112", " ", "\n", "\x01", "😀"]
    parts += ["+44 20 7946 0958", "+1 (017) 555-7713", "+", "7", "42", "-", "(", "DE89370400440532013000", "call"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(400)]
    texts += [None, "", "x" * 10_000 + " a@b.cc", "1.2.3.4 " * 2_500, "1 " * 20_000, "+1......" * 2_000]
    frame = spark.createDataFrame([(n, text, "old") for n, text in enumerate(texts)], "doc_id long, text string, spans string")
    found = personal_data.find_personal_data(frame).collect()
    assert len(found) == len(texts)
    for r in found:
        assert [(s["kind"], s["start"], s["end"]) for s in r["spans"] if not s["added"]] == _plain_spans(r["text"] or "")
        for a, b in itertools.product(r["spans"][:50], r["spans"][:50]):
            assert not a["added"] or a is b or a["end"] <= b["start"] or b["end"] <= a["start"]
    assert personal_data.find_personal_data(frame.limit(0)).count() == 0


def test_personal_data_by_checksum_and_context(spark):
    texts = {
        "cards side by side": ("7536784127813050 4845168114407329", ["card", "card"]),
        "account": ("Account DE89 3704 0044 0532 0130 00.", ["iban"]),
        "wrong check digits": ("Account DE88 3704 0044 0532 0130 00.", []),
        "local number": ("Please call 555 123 4567 today", ["phone"]),
        "number without context": ("Part 555 123 4567 of the list", []),
        "context too far away": ("call " + "word " * 20 + "555 123 4567", []),
    }
    frame = spark.createDataFrame([(name, text) for name, (text, _) in texts.items()], "name string, text string")
    found = {r["name"]: [s["kind"] for s in r["spans"]] for r in personal_data.find_personal_data(frame).collect()}
    assert found == {name: kinds for name, (_, kinds) in texts.items()}


def _cheapest(rows):
    """Cost, letters and lines of the cheapest repair, by trying every edit in every state."""
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    names = {"u": "user", "a": "assistant"}

    def inserted(best):
        for _ in range(3):
            for state, (cost, edits, lines) in list(best.items()):
                due = "a" if state == "u" else "u"
                new = (cost + 3, edits + "I", [*lines, names[due] + ":"])
                best[due] = min(best.get(due, new), new)
        return best

    best, seen = {"": (0, "", [])}, set()
    for role, text in rows:
        words = text.strip(WORDLESS)
        lost, extra = not words or (role, text) in seen, 0 if words[-1:] in tuple(".!?") else 3
        seen.add((role, text))
        new = {}
        for state, (cost, edits, lines) in inserted(best).items():
            options = [(state, cost + 4, "D", [])]
            if not lost:
                due = "a" if state == "u" else "u"
                options.append((due, cost + 3 + extra, "R", [f"{names[due]}:{text}"]))
                if (state, role[:1]) in after:
                    options.append((after[state, role[:1]], cost + extra, "K", [f"{role}:{text}"]))
            for reached, total, edit, line in options:
                candidate = (total, edits + edit, lines + line)
                new[reached] = min(new.get(reached, candidate), candidate)
        best = new
    return min(best for state, best in inserted(best).items() if state in ("", "a"))


@pytest.mark.parametrize("block_turns", [4_096, 4])
def test_conversations(spark, monkeypatch, block_turns):
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", block_turns)
    rng = random.Random(6)
    roles, texts = ["user", "assistant", "system", "user", "assistant", "tool", None], ["Yes.", "No!", "and then", "", " \t", "What?", None]
    turns = [(conv, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for conv in [*range(60), None] for _ in range(rng.randint(1, 14))]
    turns += [(70, n, roles[n % 2], f"Turn {n}.") for n in range(50)] + [(71, 0, "user", "Same.")] * 40
    turns += [(72, 0, "user", "long " * 100_000 + "."), (72, 5, "assistant", "Ok.")]
    share_package(spark)
    frame = spark.createDataFrame([(*row, "x") for row in turns], "conv_id long, turn long, role string, text string, block string").repartition(4)
    ids = spark.createDataFrame([(n,) for n in [*range(74), None]], "conv_id long")
    found = {r["conv_id"]: r for r in conversation_repair.conversation_reports(frame, ids).collect()}
    assert set(found) == {*range(74), None}
    for conv, report in found.items():
        rows = [(t is not None, t or 0, r or " ", " " if x is None else x) for c, t, r, x in turns if c == conv]
        said = [row[2:] for row in sorted(rows)]
        cost, edits, lines = _cheapest(said)
        assert (report["cost"], report["audit"]) == (cost, edits)
        assert report["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        numbers = {row[1] for row in rows if row[0]}
        assert report["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert report["illegal"] == sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(said, said[1:]))
    assert (found[71]["duplicate"], found[73]["cost"], found[73]["audit"]) == (39, 0, "")
    assert conversation_repair.repair_conversations(frame.limit(0)).count() == 0

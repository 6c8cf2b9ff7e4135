"""The filter audit against applying every order of filters row by row."""

import random
import re
from itertools import permutations

from quarry.llm import filter_audit

DOCS = "doc_id long, source string, text string, part string"
LABELS = "doc_id long, quality int, toxic int"


def test_neighbour_swaps_visit_every_order():
    for items in range(6):
        order = list(range(items))
        seen = {tuple(order)}
        for place in filter_audit.neighbour_swaps(items):
            order[place : place + 2] = reversed(order[place : place + 2])
            assert tuple(order) not in seen
            seen.add(tuple(order))
        assert seen == set(permutations(range(items)))


def failures(text: str) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    capitals = sum("A" <= c <= "Z" for c in text)
    fails = {"A": len(words) < 200, "B": 2 * len(set(words)) < len(words), "C": 50 * capitals > len(text), "D": bool(re.search(r"[#$%&*|]", text))}
    return {letter for letter, failed in fails.items() if failed}


def test_audit_equals_filtering_row_by_row(spark):
    draw = random.Random(3)
    texts = [None, "", "one Word", "a b " * 250, " ".join(f"w{i}" for i in range(220)), "X" + " ".join(f"#{i}" for i in range(200))]
    docs = [(i, draw.choice(["a", "b", None, ""]), draw.choice(texts), "x") for i in range(80)]
    docs += [docs[5], docs[5], (None, "a", "one Word", "x"), (None, "a", "one Word", "x"), (7, "b", "", "x")]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 80, 2)] + [(4, 1, 0), (None, 1, 1)]
    least = {}
    for i, _, text, _ in docs:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    good, toxic = {r[0] for r in labels if r[1] == 1} - {None}, {r[0] for r in labels if r[2] == 1} - {None}
    parts = {}
    for i, source, text, _ in docs:
        copy = {"E"} if i is not None and i > least[text or ""] else set()
        parts.setdefault(source or "", []).append((failures(text or "") | copy, i in good, i in toxic))
    want = {}
    for part, rows in parts.items():
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, letter in enumerate(order, 1):
                gone, left = [r for r in left if letter in r[0]], [r for r in left if letter not in r[0]]
                shapley[letter] += len(gone)
                redundant = sum(letter in r[0] for r in rows) - len(gone)
                alone = sum(r[0] == {letter} for r in rows)
                want[part, "".join(order), step] = [letter, len(left), len(gone), redundant, alone, sum(r[1] for r in gone), sum(r[2] for r in gone)]
        for key, row in want.items():
            if key[0] == part:
                row.append(shapley[row[0]])
    found = filter_audit.audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in found} == want
    assert len(found) == 600 * len(parts)


def test_no_documents(spark):
    assert filter_audit.audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0

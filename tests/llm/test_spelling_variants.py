"""Spelling variants against a comparison of all words; all words are made up."""

from __future__ import annotations

import random
from collections import Counter

from jobstar.llm import spelling_variants


def near(a, b):
    """Whether exactly one letter must be inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[start + (len(a) == len(b)) :] == b[start + 1 :]


def brute_force(words):
    n = {w: c for w, c in Counter(w for w in words if w is not None).items() if len(w) >= 7 and c >= 2}
    found = {}
    for w, c in n.items():
        others = sorted((-n[o], o) for o in n if near(w, o))
        form = others[0][1] if others and -others[0][0] >= 10 * c else None
        found[w] = [form, None, c, len(others), n[form] if form else None]
    for w, row in found.items():
        root = w
        while found[root][0]:
            root = found[root][0]
        row[1] = root
    return {w: tuple(row) for w, row in found.items()}


def group(spark, words):
    table = spark.createDataFrame([(w, 7) for w in words], "word string, n int")
    rows = spelling_variants.group_variants(table).collect()
    assert len({r["word"] for r in rows}) == len(rows)
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}


def some_words():
    rng = random.Random(4)
    words = []
    for _ in range(60):
        word = "".join(rng.choice("abé") for _ in range(rng.randrange(6, 12)))
        words += [word] * rng.choice([1, 2, 25, 300])
        for _ in range(12):
            at = rng.randrange(len(word))
            words += [word[:at] + rng.choice(["", "a", "ß", word[at] * 2]) + word[at + 1 :]] * rng.choice([1, 2, 3])
    return words + [None, "", "short", "short", "abcdefg"]


def test_variants_equal_those_of_all_pairs(spark):
    words = some_words()
    assert group(spark, words) == brute_force(words)


def test_words_that_share_a_half_meet_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "WORDS", 16)
    rng = random.Random(5)
    words = 2 * [start + "".join(rng.choice("ab") for _ in range(6)) for start in ["common"] * 90 + ["commo"] * 20]
    assert group(spark, words) == brute_force(words)


def test_forms_are_followed_to_the_last(spark):
    words = ["letters"] * 2000 + ["letterss"] * 200 + ["lettersss"] * 20 + ["lettersssx"] * 2
    got = group(spark, words)
    assert got == brute_force(words) and {r[1] for r in got.values()} == {"letters"}


def test_very_long_words_and_no_words(spark):
    long = "ab" * 10_000
    assert group(spark, [long] * 30 + [long[1:]] * 3 + [long[:99] + "x" + long[100:]] * 2) == {
        long: (None, long, 30, 2, None), long[1:]: (long, long, 3, 1, 30), long[:99] + "x" + long[100:]: (long, long, 2, 1, 30)
    }
    assert group(spark, []) == {}


def test_runs_of_letters_are_whole(spark, documents):
    docs = documents([(1, "Überaus-Letters ABCDEFÀ short x" + "y" * 300_000), (2, None), (3, ""), (4, "1234567")])
    got = [(r["doc_id"], r["word"]) for r in spelling_variants.runs(docs).collect()]
    assert sorted(got) == [(1, "abcdefÀ"), (1, "letters"), (1, "x" + "y" * 300_000), (1, "Überaus")]

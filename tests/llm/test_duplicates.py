"""Exact and near-duplicates against brute force."""

from __future__ import annotations

import random

import numpy as np

from jobstar.llm import exact_dedup, order_minhash


def test_of_equal_texts_the_largest_id_stays(documents):
    docs = documents([(1, "Ab c"), (5, "aB C"), (3, "Äb"), (4, "äb"), (6, None), (7, ""), (None, "ab c"), (9, "z"), (9, "z")])
    got = [(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.deduplicate(docs).collect()]
    # Only A-Z are equal in either case; of rows that repeat an id, one stays.
    assert sorted(got, key=str) == sorted(
        [(1, 5, 3, False), (5, 5, 3, True), (None, 5, 3, False), (3, 3, 1, True), (4, 4, 1, True), (6, 7, 2, False), (7, 7, 2, True), (9, 9, 2, False), (9, 9, 2, True)],
        key=str,
    )
    kept = exact_dedup.distinct_documents(docs)
    assert kept.columns == docs.columns and kept.count() == 5


def test_texts_that_share_a_digest_are_told_apart(documents, monkeypatch):
    monkeypatch.setattr(exact_dedup, "COPIES", 2)  # so that copies are compared in several parts
    docs = documents([(1, "aa"), (2, "aa"), (3, "bb"), (4, "bb"), (5, "cc"), (6, "other length")])
    got = exact_dedup.deduplicate(docs, digest=lambda data: str(len(data))).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in got} == {1: (2, 2), 2: (2, 2), 3: (4, 2), 4: (4, 2), 5: (5, 1), 6: (6, 1)}


def test_later_deliveries_meet_the_state_of_earlier_ones(documents, tmp_path):
    first, second = documents([(1, "a"), (2, "b")]), documents([(3, "A"), (4, "c")])
    folder = str(tmp_path / "state")
    exact_dedup.deduplicate(first, folder=folder).collect()
    got = exact_dedup.deduplicate(second, folder=folder, earlier=first).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in got} == {3: (3, 2), 4: (4, 1)}


def near_rows():
    """Texts of random words: one with many edited copies, pairs, and texts that only share a passage."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    base, passage = [word() for _ in range(150)], [word() for _ in range(60)]
    rows = []
    for i in range(60):
        copy = list(base)
        for _ in range(i % 9):
            copy[rng.randrange(150)] = word()
        rows.append(" ".join(copy))
    rows += [" ".join([*passage, *(word() for _ in range(90))]) for _ in range(40)]
    rows += [rows[70], rows[71].upper(), "", None, "one", "one", "two words"]
    return rows


def brute_force(rows, apart=0.2):
    kmers = [order_minhash.kmers([t or ""])[0] for t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if len(kmers[i]) and len(kmers[j]) and order_minhash.distance(kmers[i], kmers[j], apart) < order_minhash.FAR:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(rows))]


def test_classes_equal_those_of_all_pairs(documents, monkeypatch):
    rows = near_rows()
    for group in (512, 8):  # small groups make shared keys go through several levels
        monkeypatch.setattr(order_minhash, "GROUP", group)
        got = {r["doc_id"]: r["class_id"] for r in order_minhash.near_duplicates(documents(list(enumerate(rows)))).collect()}
        assert [got[i] for i in range(len(rows))] == brute_force(rows)


def bridged_rows(seed):
    """Two large classes that one pair of texts joins, with texts that hold the passages of either in another order."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    edited = lambda words, *places: [word() if i in places else w for i, w in enumerate(words)]
    middle = [word() for _ in range(200)]
    edge = edited(middle, 10)
    other_edge = edited(edge, 30, 60, 90, 120)
    other_middle = edited(other_edge, 140)
    copies = [edited(m, i) for m, n in ((middle, 3), (other_middle, 1)) for i in range(150, 195) for _ in range(n)]
    moved = [[*t[: i - 25], *t[i:], *t[i - 25 : i]] if i < 200 else [*t[175:], *t[:175]] for t in (edge, other_edge) for i in range(25, 201, 25)]
    return [" ".join(t) for t in (middle, edge, other_edge, other_middle, *copies, *moved)]


def test_one_link_joins_two_large_classes(documents):
    rows = bridged_rows(3)
    expected = brute_force(rows)
    assert expected[:4] == [0, 0, 0, 0] and brute_force([rows[0], *rows[2:]])[2] != 0
    got = {r["doc_id"]: r["class_id"] for r in order_minhash.near_duplicates(documents(list(enumerate(rows)))).collect()}
    assert [got[i] for i in range(len(rows))] == expected


def test_no_table_of_pairs_is_made_for_a_large_group(documents, monkeypatch):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    base = [word() for _ in range(150)]
    rows = []
    for _ in range(300):  # most are a little too far from one another
        places = rng.sample(range(150), 2)
        rows.append(" ".join(word() if i in places else w for i, w in enumerate(base)))
    sizes, write = [], order_minhash.written

    def counted(df, name):
        table = write(df, name)
        sizes.append(table.count())
        return table

    monkeypatch.setattr(order_minhash, "written", counted)
    got = {r["doc_id"]: r["class_id"] for r in order_minhash.near_duplicates(documents(list(enumerate(rows)))).collect()}
    assert [got[i] for i in range(len(rows))] == brute_force(rows)
    assert max(sizes) <= 20 * len(rows)  # a text has fewer keys than that


def test_near_duplicates_of_few_rows(documents):
    assert order_minhash.near_duplicates(documents([])).count() == 0
    docs = documents([(1, "a b c d e f"), (2, "A  b c d e f"), (None, "a b c d e f"), (4, None)])
    kept = order_minhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "4", "None"]


def test_shortened_copies_pass_the_estimate():
    rng, n, lowest = np.random.default_rng(3), 2000, order_minhash.LOWEST
    for kept in (0.8, 1.0):
        missed = 0
        for _ in range(4000):
            whole = rng.random(n)
            other = whole[: int(n * 0.8)] if kept < 1 else np.append(whole[: n * 8 // 9], rng.random(n - n * 8 // 9))
            common = len(np.intersect1d(np.partition(whole, lowest)[:lowest], np.partition(other, lowest)[:lowest]))
            missed += order_minhash.estimate(common, n, len(other), 0.8, min, max) < 0.8
        assert missed <= 2

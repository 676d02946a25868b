"""Generic operators against brute-force results on small inputs built here."""

from __future__ import annotations

import itertools
import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from jobstar.functions.text import text_key
from jobstar.operators.keys import binary_text_key, competition_rank, dense_keys
from jobstar.operators.quantiles import lower_median, middle_median, quantiles_at
from jobstar.plans.quality import primary_key_violations, suspected_rows
from jobstar.plans.reports import mask_keys, superset_counts
from jobstar.plans.warehouse import job_id_duplicates
from jobstar.schema import SKILL_COLUMNS


def _values(seed: int, n: int = 400):
    rnd = random.Random(seed)
    # Few groups, heavy ties and one group holding most rows.
    return [(rnd.choice(["a", "a", "a", "b", "c"]), rnd.choice([None, *range(20)])) for _ in range(n)]


def test_exact_quantiles_match_sorting(spark):
    rows = _values(1)
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r["g"]: (r["q1"], r["q3"]) for r in quantiles_at(df, ["g"], "v", {"q1": 0.25, "q3": 0.75}).collect()}
    lo = {r["g"]: r["m"] for r in lower_median(df, ["g"], "v", "m").collect()}
    mid = {r["g"]: r["m"] for r in middle_median(df, ["g"], "v", "m").collect()}
    for g in {"a", "b", "c"}:
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        n = len(vals)
        assert got[g] == (vals[math.ceil(0.25 * n) - 1], vals[math.ceil(0.75 * n) - 1])
        assert lo[g] == vals[math.ceil(0.5 * n) - 1]
        expected_mid = vals[n // 2] if n % 2 else (vals[n // 2 - 1] + vals[n // 2]) / 2
        assert mid[g] == expected_mid


def test_distributed_numbering_and_rank_match_windows(spark):
    rnd = random.Random(3)
    df = spark.createDataFrame([(rnd.randint(0, 50), i) for i in range(1000)], "score int, id int").repartition(7)
    expected_rank = {r["id"]: r["rk"] for r in df.withColumn("rk", F.rank().over(Window.orderBy(F.col("score").desc()))).collect()}
    got_rank = {r["id"]: r["rk"] for r in competition_rank(df, [F.col("score").desc()], "rk").collect()}
    assert got_rank == expected_rank
    order = [F.col("score"), F.col("id")]
    expected_keys = {r["id"]: r["k"] for r in df.withColumn("k", F.row_number().over(Window.orderBy(*order))).collect()}
    got_keys = {r["id"]: r["k"] for r in dense_keys(df, order, "k").collect()}
    assert got_keys == expected_keys


def test_superset_counts_match_brute_force(spark):
    bits = 6
    rnd = random.Random(5)
    masks = [rnd.getrandbits(bits) for _ in range(300)]
    counts = {}
    for m in masks:
        counts[m] = counts.get(m, 0) + 1
    df = spark.createDataFrame(list(counts.items()), "mask long, n long")
    got = {r["mask"]: r["support"] for r in superset_counts(df, bits=bits, chunk=4).collect()}
    for c in range(1 << bits):
        expected = sum(n for m, n in counts.items() if m & c == c)
        assert got.get(c, 0) == expected
    keys = spark.createDataFrame([(0b101001,)], "mask long").select(mask_keys(F.col("mask"), bits).alias("k")).first()["k"]
    assert keys == [1, 4, 6]


def brute_force_rules(itemsets: list[frozenset], min_support: float, min_confidence: float) -> dict:
    n = len(itemsets)
    items = sorted(set().union(*itemsets))
    support = {}
    for size in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, size):
            s = frozenset(combo)
            c = sum(1 for t in itemsets if s <= t)
            if c >= min_support * n:
                support[s] = c
                found = True
        if not found:
            break
    rules = {}
    for z, cz in support.items():
        if len(z) < 2:
            continue
        for y in z:
            x = z - {y}
            conf = cz / support[x]
            if conf >= min_confidence:
                rules[(tuple(sorted(x)), y)] = (cz / n, conf, conf / (support[frozenset([y])] / n))
    return rules


def test_association_rules_match_brute_force(spark, sf001):
    from jobstar.plans.reports import skill_association_rules
    from jobstar.plans.warehouse import Warehouse
    from jobstar.schema import SKILL_COLUMNS
    from jobstar.sources.postings import read_postings

    wh = Warehouse(read_postings(spark, sf001))
    flags = wh.facts(keys=[], keep=SKILL_COLUMNS).select(*SKILL_COLUMNS).toPandas()
    itemsets = [frozenset(k + 1 for k, c in enumerate(SKILL_COLUMNS) if row[c] == 1) for _, row in flags.iterrows()]
    expected = brute_force_rules(itemsets, 0.01, 0.3)
    got = {(tuple(r["antecedent"]), r["consequent"]): (r["support"], r["confidence"], r["lift"]) for r in skill_association_rules(wh).collect()}
    assert set(got) == set(expected)
    for key, values in expected.items():
        assert all(abs(a - b) < 1e-9 for a, b in zip(got[key], values))


def test_binary_keys_are_equal_exactly_where_the_collation_is(spark):
    ascii_chars = [chr(i) for i in range(32, 127)]
    texts = [f"x{a}{b}" for a in ascii_chars for b in ascii_chars] + ["é", "E", "e ", "É", "æ", "AE", "ñ", "Ñ ", "ß", "ss", "日本", "", " ", "\x01e", None]
    df = binary_text_key(spark.createDataFrame([(t,) for t in texts], "t string"), "t", "k")
    groups = df.select(text_key("t").alias("c"), "k").where("k is not null")
    per_text = groups.groupBy("c").agg(F.count_distinct("k").alias("n"))
    per_key = groups.groupBy("k").agg(F.count_distinct("c").alias("n"))
    assert df.count() == len(texts) and df.where("k is null").count() == 1
    assert per_text.where("n > 1").isEmpty() and per_key.where("n > 1").isEmpty()


def test_repeated_and_missing_keys_are_found_in_blocks_of_facts(spark):
    links = [(k, s) for k in range(1, 300) for s in (1, 2)] + [(64, 2), (-1, 1), (None, 1), (None, 1), (200, None)]
    bridge = spark.createDataFrame(links, "Job_Key long, Skill_Key long")
    found = primary_key_violations({"Bridge_Skill_JobPosting": bridge}).collect()
    assert sorted((r["key_value"], r["rows"]) for r in found) == [("200,NULL", 1), ("64,2", 2), ("NULL,1", 2)]
    assert {r[0] // 64 for r in suspected_rows(bridge, ["Job_Key", "Skill_Key"]).where("Job_Key is not null").collect()} == {1, 3}


def test_repeated_job_ids_are_counted_over_their_spellings(spark):
    facts = spark.createDataFrame([("a",), ("A ",), ("á",), ("b",), ("c",), ("c",), (None,), (None,)], "job_id string")
    assert sorted(tuple(r) for r in job_id_duplicates(facts).collect()) == [("A ", 3), ("c", 2)]

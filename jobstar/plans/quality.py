"""Data-quality checks: rejected postings, reconciliation, declared constraints and input audits.

The warehouse declares keys, uniqueness, NOT NULL, text widths and numeric
types. Parquet enforces none of them, so each is a query that returns its
violations; ``constraint_report`` runs them all against a build before
anything is written. Checks aggregate to one row per offending value, so
their output stays small however large the input is.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstar.functions.measures import MEASURES, conform, utc_day
from jobstar.functions.text import first_word, text_key
from jobstar.operators.keys import written
from jobstar.plans.warehouse import LOOKUP_COLUMNS, RANKED, STAGE, Warehouse, job_id_duplicates
from jobstar.schema import INDUSTRY_AI_STAGES, NOT_NULL_EXTRA, TABLES, TEXT_WIDTHS

LOOKUP_NAMES = list(LOOKUP_COLUMNS)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---- rejected postings -----------------------------------------------------------------------
def stage_matches(col: str | Column = STAGE) -> Column:
    """True when the stage equals a seeded stage ignoring case, accents and trailing spaces."""
    c = text_key(col)
    return F.coalesce(reduce(lambda a, b: a | b, [c == F.lit(name) for _, name in INDUSTRY_AI_STAGES]), F.lit(False))


def failed_lookups() -> Column:
    """Names of the lookups a staged row fails, in lookup order; empty for a fact.

    Every ranked dimension holds all non-NULL values of the same rows, so only
    a NULL compared value (or an unseeded stage) can fail.
    """
    names = []
    for name, cols in LOOKUP_COLUMNS.items():
        fails = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        if name == "stage":
            fails = ~stage_matches()
        names.append(F.when(fails, F.lit(name)))
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def rejected_postings(postings: DataFrame) -> DataFrame:
    r = postings.select("record_id", "job_id", failed_lookups().alias("failed"))
    return r.where(F.size("failed") > 0)


def load_reconciliation(wh: Warehouse) -> DataFrame:
    p = wh.postings
    inputs = p.groupBy("posting_year").agg(F.count(F.lit(1)).alias("input_rows"))
    facts = wh.facts(keys=[]).groupBy("posting_year").agg(F.count(F.lit(1)).alias("facts"))
    rejected = (
        p.where(F.size(failed_lookups()) > 0).groupBy("posting_year").agg(F.count(F.lit(1)).alias("rejected"))
    )
    out = inputs.join(facts, "posting_year", "left").join(rejected, "posting_year", "left")
    out = out.select(
        "posting_year", "input_rows",
        F.coalesce("facts", F.lit(0)).cast("long").alias("facts"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
    )
    return out.withColumn("balanced", F.col("input_rows") == F.col("facts") + F.col("rejected"))


def source_file_audit(wh: Warehouse) -> DataFrame:
    p = wh.postings
    per = p.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.size(failed_lookups()) > 0).alias("rejected"),
        F.count_if(F.col("job_id").isNull()).alias("missing_id"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )
    facts = wh.facts(keys=[], keep=["source_file"]).groupBy("source_file").agg(F.count(F.lit(1)).alias("facts"))
    out = per.join(facts, "source_file", "left")
    return out.select(
        "source_file", "rows", F.coalesce("facts", F.lit(0)).cast("long").alias("facts"),
        "rejected", "missing_id", "first_ingested", "last_ingested",
    )


def rejects_by_day(postings: DataFrame) -> DataFrame:
    day = utc_day("ingested_at")
    totals = postings.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("_all"))
    failed = postings.select(day.alias("day"), F.explode(failed_lookups()).alias("lookup"))
    per = failed.groupBy("day", "lookup").agg(F.count(F.lit(1)).alias("rows"))
    return per.join(totals, "day").select("day", "lookup", "rows", (F.col("rows") / F.col("_all")).cast("double").alias("share"))


# ---- arrival ------------------------------------------------------------------------------------
def late_cutoff(year: Column) -> Column:
    """Date from which a posting of ``year`` counts as late: January 1 of the next year plus 180 days."""
    return F.date_add(F.make_date(year + F.lit(1), F.lit(1), F.lit(1)), 180)


def is_late(ts: str = "ingested_at", year: str = "posting_year") -> Column:
    return F.coalesce(utc_day(ts) >= late_cutoff(F.col(year)), F.lit(False))


def late_postings(postings: DataFrame) -> DataFrame:
    delay = F.datediff(utc_day("ingested_at"), F.make_date(F.col("posting_year") + F.lit(1), F.lit(1), F.lit(1)))
    per = postings.groupBy("posting_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_late()).alias("late"),
        F.max(F.when(is_late(), delay)).cast("int").alias("max_delay_days"),
    )
    return per.select("posting_year", "rows", "late", (F.col("late") / F.col("rows")).cast("double").alias("late_share"), "max_delay_days")


# ---- checks on the staged input -------------------------------------------------------------------
# Staged columns with the width of the warehouse column they land in; company_group is derived.
INPUT_WIDTHS = {
    "job_id": 36,
    "country": 100,
    "region": 100,
    "company_name": 100,
    "industry": 100,
    "job_title": 100,
    "seniority_level": 30,
    STAGE: 20,
    "company_group": 50,
}


def text_length(c: Column) -> Column:
    """Characters after removing trailing spaces, as the declared width counts them."""
    return F.char_length(F.rtrim(c))


def check_lengths(postings: DataFrame) -> DataFrame:
    values = {c: F.col(c) for c in INPUT_WIDTHS if c != "company_group"}
    values["company_group"] = first_word("company_name")
    over = [
        F.when(text_length(v) > F.lit(INPUT_WIDTHS[name]), F.struct(F.lit(name).alias("column_name"), v.alias("value")))
        for name, v in values.items()
    ]
    hits = postings.select(F.explode(F.filter(F.array(*over), lambda x: x.isNotNull())).alias("_h")).select("_h.*")
    per = hits.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    return per.select("column_name", "value", text_length(F.col("value")).alias("length"), "rows")


def check_ranges(postings: DataFrame) -> DataFrame:
    y = F.col("posting_year")
    checks = [F.when(y.isNull() | (y < 2010), F.struct(F.lit("posting_year").alias("column_name"), y.cast("string").alias("value")))]
    for src, _, places, target in MEASURES:
        bad = F.col(src).isNotNull() & conform(src, places, target).isNull()
        checks.append(F.when(bad, F.struct(F.lit(src).alias("column_name"), F.col(src).cast("string").alias("value"))))
    hits = postings.select("record_id", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("_h"))
    return hits.select("record_id", "_h.column_name", "_h.value")


def check_job_id_unique(postings: DataFrame) -> DataFrame:
    # Exact spellings first (a hash aggregate), then the collation groups.
    exact = postings.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.size(failed_lookups()) == 0).alias("_in_fact")
    )
    per = exact.groupBy(text_key("job_id").alias("_k")).agg(
        F.min("job_id").alias("job_id"),
        F.count(F.lit(1)).alias("spellings"),
        F.sum("_rows").cast("long").alias("rows"),
        F.sum("_in_fact").cast("long").alias("in_fact"),
    )
    return per.where(F.col("rows") >= 2).select(F.col("job_id").cast("string").alias("job_id"), "spellings", "rows", "in_fact")


SPELLING_COLUMNS = ["country", "region", "company_name", "industry", "job_title", "seniority_level", STAGE]


def spelling_variants(postings: DataFrame) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in SPELLING_COLUMNS])
    exact = (
        postings.select(F.explode(pairs).alias("_p")).select("_p.*")
        .where(F.col("spelling").isNotNull())
        .groupBy("column_name", "spelling").agg(F.count(F.lit(1)).alias("rows"))
    )
    keyed = exact.withColumn("_k", text_key("spelling"))
    groups = keyed.groupBy("column_name", "_k").agg(
        F.min("spelling").alias("canonical"), F.count(F.lit(1)).alias("_variants")
    ).where(F.col("_variants") >= 2)
    out = keyed.join(groups, ["column_name", "_k"])
    return out.select(
        "column_name", F.col("canonical").cast("string").alias("canonical"), F.col("spelling").cast("string").alias("spelling"), "rows"
    )


def input_profile(postings: DataFrame) -> DataFrame:
    cols = postings.columns
    stats = postings.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_nulls_{i}") for i, c in enumerate(cols)],
        *[F.min(c).cast("string").alias(f"_min_{i}") for i, c in enumerate(cols)],
        *[F.max(c).cast("string").alias(f"_max_{i}") for i, c in enumerate(cols)],
    )
    per_col = F.array(*[
        F.struct(
            F.lit(i).alias("_i"), F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
            F.col(f"_nulls_{i}").alias("nulls"), F.col(f"_min_{i}").alias("min_value"), F.col(f"_max_{i}").alias("max_value"),
        )
        for i, c in enumerate(cols)
    ])
    profile = stats.select(F.explode(per_col).alias("_s")).select("_s.*")
    # Distinct values: one shuffle of (column, value) pairs, combined map-side.
    pairs = F.array(*[F.struct(F.lit(i).alias("_i"), F.col(c).cast("string").alias("_v")) for i, c in enumerate(cols)])
    distinct = (
        postings.select(F.explode(pairs).alias("_p")).select("_p.*").where(F.col("_v").isNotNull())
        .distinct().groupBy("_i").agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    out = profile.join(distinct, "_i", "left")
    return out.select(
        "column_name", "rows", "nulls", F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        "min_value", "max_value",
    )


# Dimension name -> staged columns it is built from, for first-appearance monitoring.
MEMBER_COLUMNS = {
    "company": ["company_name"],
    "job_title": ["job_title"],
    "industry": ["industry"],
    "seniority": ["seniority_level"],
    "geography": ["country", "region"],
}


def new_dimension_members(postings: DataFrame) -> DataFrame:
    frames = []
    for dim, cols in MEMBER_COLUMNS.items():
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        # Exact spellings first: the hot employer collapses to a handful of rows here.
        exact = postings.where(present).groupBy(*cols).agg(
            F.min(F.struct("ingested_at", "record_id")).alias("_first"), F.count(F.lit(1)).alias("_n")
        )
        keys = [text_key(c).alias(f"_k{i}") for i, c in enumerate(cols)]
        per = exact.groupBy(*keys).agg(
            *[F.min(c).alias(c) for c in cols], F.min("_first").alias("_first"), F.sum("_n").alias("postings")
        )
        member = F.col(cols[0]) if len(cols) == 1 else F.concat(F.col(cols[0]), F.lit(" / "), F.col(cols[1]))
        frames.append(per.select(
            F.lit(dim).alias("dimension"), member.cast("string").alias("member"),
            F.col("_first.ingested_at").alias("first_seen"), F.col("_first.record_id").alias("first_record_id"),
            F.col("postings").cast("long").alias("postings"),
        ))
    return union_all(frames)


# ---- constraints on a built warehouse -------------------------------------------------------------
def key_text(cols: list[str]) -> Column:
    """A key as text: the value itself for one column (NULL stays NULL), comma-joined for a pair."""
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


def suspected_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``df`` that may repeat a key or have a NULL in it, with some of their neighbours.

    64 successive numbers of the first key share one row that has a bit for each,
    so a table as long as the facts is checked without shuffling its keys.
    """
    block = F.shiftright(keys[0], 6)
    bit = F.expr(f"shiftleft(1L, cast({keys[0]} & 63 as int))")
    blocks = df.groupBy(block.alias("_b"), *keys[1:]).agg(F.count(F.lit(1)).alias("_n"), F.bit_or(bit).alias("_bits"))
    null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in ["_b", *keys[1:]]])
    found = written(blocks.where(null | (F.bit_count("_bits") < F.col("_n"))).select("_b").distinct(), "suspected-keys")
    return df.join(found, block.eqNullSafe(F.col("_b")), "left_semi")


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for name, df in tables.items():
        keys = TABLES[name][1]
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        if "Job_Key" in keys:
            df = suspected_rows(df.select(*keys), keys)
        per = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where((F.col("rows") > 1) | any_null)
        frames.append(per.select(F.lit(name).alias("table_name"), key_text(keys).alias("key_value"), "rows"))
    return union_all(frames)


def violation(found: Column, check: str, column: str, value: Column) -> Column:
    return F.when(found, F.struct(F.lit(check).alias("check"), F.lit(column).alias("column_names"), value.cast("string").alias("value")))


def null_checks(table: str) -> list[Column]:
    return [violation(F.col(c).isNull(), "not_null", c, F.lit(None)) for c in TABLES[table][1] + NOT_NULL_EXTRA.get(table, [])]


def value_checks(table: str) -> list[Column]:
    """Too wide texts, negative keys and, for facts, measures that do not fit their type (``raw_`` columns)."""
    checks = [
        violation(text_length(F.col(c)) > F.lit(width), "length", c, F.col(c))
        for (name, c), width in TEXT_WIDTHS.items() if name == table
    ]
    keys = [n for n in TABLES[table][0].names if n.lower().endswith("_key")]
    checks += [violation(F.col(c) < 0, "range", c, F.col(c)) for c in keys]
    if table == "Fact_JobPosting":
        for src, out, places, target in MEASURES:
            raw = F.col(f"raw_{src}")
            checks.append(violation(raw.isNotNull() & conform(f"raw_{src}", places, target).isNull(), "range", out, raw))
    return checks


def row_violations(tables: dict[str, DataFrame], checks: Callable[[str], list[Column]]) -> DataFrame:
    """Violations that a row shows by itself: one pass per table, then one count per offending value."""
    hits = [
        df.select(F.lit(name).alias("table_name"), F.explode(F.array_compact(F.array(*checks(name)))).alias("_v"))
        for name, df in tables.items()
    ]
    found = union_all(hits).select("table_name", "_v.*")
    return found.groupBy("table_name", "check", "column_names", "value").agg(F.count(F.lit(1)).alias("rows"))


def unique_job_id_violations(facts: DataFrame) -> DataFrame:
    return job_id_duplicates(facts).select(
        F.lit("Fact_JobPosting").alias("table_name"), F.lit("job_id").alias("column_names"),
        F.col("job_id").cast("string").alias("value"), F.col("rows").cast("long").alias("rows"),
    )


def constraint_report(build: "Build") -> DataFrame:
    tables = build.tables
    key_cols = F.create_map(*[x for name in tables for x in (F.lit(name), F.lit(",".join(TABLES[name][1])))])
    pk = primary_key_violations(tables).select(
        "table_name", F.lit("primary_key").alias("check"),
        F.element_at(key_cols, F.col("table_name")).alias("column_names"), F.col("key_value").alias("value"), "rows",
    )
    ids = unique_job_id_violations(tables["Fact_JobPosting"]).withColumn("check", F.lit("unique_job_id"))
    rows = row_violations(tables | {"Fact_JobPosting": build.fact_raw}, lambda t: null_checks(t) + value_checks(t))
    return union_all([pk, ids.select(*pk.columns), rows])


def check_primary_keys(build: "Build") -> DataFrame:
    return primary_key_violations(build.tables)


def check_not_null(build: "Build") -> DataFrame:
    return row_violations(build.tables, null_checks).select("table_name", "column_names", "rows").withColumnRenamed("column_names", "column_name")


# Fact and bridge key columns with the table and key they refer to.
REFERENCES = [
    ("Fact_JobPosting", "JobDisp_key", "Dim_JobDisplacement"),
    ("Fact_JobPosting", "AI_Level_Key", "Dim_AI_Level"),
    ("Fact_JobPosting", "IndustryAi_Key", "Dim_IndustryAI"),
    ("Fact_JobPosting", "SeniorityLevel_Key", "Dim_SeniorityLevel"),
    ("Fact_JobPosting", "JobTitle_Key", "Dim_JobTitle"),
    ("Fact_JobPosting", "Industry_Key", "Dim_Industry"),
    ("Fact_JobPosting", "Company_Key", "Dim_Company"),
    ("Fact_JobPosting", "Geo_Key", "Dim_Geography"),
    ("Fact_JobPosting", "Year_Key", "Dim_Year"),
    ("Bridge_Skill_JobPosting", "Job_Key", "Fact_JobPosting"),
    ("Bridge_Skill_JobPosting", "Skill_Key", "Dim_Skill"),
]


def fact_key_integrity(build: "Build") -> DataFrame:
    tables = build.tables
    frames = []
    for table, col, target in REFERENCES:
        ref_key = TABLES[target][1][0]
        # Count per key value first; the anti-join then sees one row per distinct key.
        per_key = tables[table].groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        known = tables[target].select(F.col(ref_key).alias("_v")).where(F.col("_v").isNotNull()).distinct()
        dangling = per_key.join(known, "_v", "left_anti").agg(F.sum("_n").alias("dangling"))
        frames.append(dangling.select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
            F.coalesce(F.col("dangling"), F.lit(0)).cast("long").alias("dangling"),
        ))
    # The fact's own key refers to nothing; it must only be there.
    own = tables["Fact_JobPosting"].agg(F.count_if(F.col("Job_Key").isNull()).alias("dangling"))
    frames.append(own.select(F.lit("Fact_JobPosting").alias("table_name"), F.lit("Job_Key").alias("column_name"), "dangling"))
    return union_all(frames)


def dimension_key_density(build: "Build") -> DataFrame:
    frames = []
    for name in ["geography", "company", "industry", "job_title", "seniority"]:
        table, key, _ = RANKED[name]
        df = build.tables[table]
        stats = df.agg(
            F.count(F.lit(1)).alias("row_count"), F.min(key).alias("min_key"), F.max(key).alias("max_key"),
            F.count_distinct(key).alias("distinct_keys"),
        )
        dense = F.when(F.col("row_count") == 0, F.lit(True)).otherwise(
            F.coalesce((F.col("min_key") == 1) & (F.col("max_key") == F.col("distinct_keys")) & (F.col("distinct_keys") == F.col("row_count")), F.lit(False))
        )
        frames.append(stats.select(
            F.lit(table).alias("table_name"), "row_count", F.col("min_key").cast("long").alias("min_key"),
            F.col("max_key").cast("long").alias("max_key"), "distinct_keys", dense.alias("dense"),
        ))
    return union_all(frames)

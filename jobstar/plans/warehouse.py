"""The star-schema load: ten dimensions, the posting fact and the skill bridge.

``Warehouse`` wraps one staged postings DataFrame and builds each table on
demand, once. Ranked dimensions are materialised (written once) when first
used, because their keys depend on the full set of values and every later
lookup must see the same keys.

A posting becomes a fact when all seven lookups match. Each ranked dimension
holds every distinct value of the same staged rows, so a non-NULL value
always finds its row; the lookup can therefore only fail on NULL, and on an
adoption stage outside the three seeded ones. Jobs that need only some keys
ask ``facts()`` for just those lookups and get exactly the same rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstar.functions.measures import (
    ai_mentioned_flag,
    ai_period,
    conform_measures,
    intensity_level,
    risk_level,
)
from jobstar.functions.text import first_word, text_key
from jobstar.operators.dimension import RankedDimension, ranked_dimension
from jobstar.operators.keys import binary_text_key, dense_keys, written
from jobstar.operators.lookup import lookup
from jobstar.schema import (
    AI_LEVELS,
    DISPLACEMENT_LEVELS,
    FACT_COLUMNS,
    INDUSTRY_AI_STAGES,
    SKILL_COLUMNS,
    SKILLS,
    TABLES,
)

# Ranked dimensions: name -> (table, key column, staged columns it is built from).
RANKED = {
    "geography": ("Dim_Geography", "Geo_Key", ["country", "region"]),
    "company": ("Dim_Company", "Company_Key", ["company_name"]),
    "industry": ("Dim_Industry", "Industry_Key", ["industry"]),
    "job_title": ("Dim_JobTitle", "JobTitle_Key", ["job_title"]),
    "seniority": ("Dim_SeniorityLevel", "SeniorityLevel_Key", ["seniority_level"]),
}

# Lookup names in the order rejected postings list them, with the staged columns each compares.
LOOKUP_COLUMNS = {
    "year": ["posting_year"],
    "geography": ["country", "region"],
    "company": ["company_name"],
    "industry": ["industry"],
    "job_title": ["job_title"],
    "seniority": ["seniority_level"],
    "stage": ["industry_ai_adoption_stage"],
}

KEY_OF = {name: spec[1] for name, spec in RANKED.items()}

STAGE = "industry_ai_adoption_stage"
SORTED_ROWS = 500_000  # postings that one task sorts: about 250 MB


def seeded(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    """A dimension of constant rows under its declared schema."""
    return spark.createDataFrame(rows, TABLES[table][0])


def label_to_key(rows: list[tuple], label: Column) -> Column:
    """Key of a seeded label, from the seed rows themselves."""
    pairs = []
    for key, name in rows:
        pairs += [F.lit(name), F.lit(key).cast("long")]
    return F.element_at(F.create_map(*pairs), label)


def year_key(year: Column) -> Column:
    return (year - F.lit(2010)).cast("long")


class Warehouse:
    """Builds the warehouse tables from one staged postings DataFrame.

    ``postings`` needs the 14 posting columns; the skill flags, ``record_id``,
    ``source_file`` and ``ingested_at`` are used when present.
    """

    def __init__(self, postings: DataFrame):
        self.postings = postings
        self.spark = postings.sparkSession
        self._ranked: dict[str, RankedDimension] = {}

    # ---- seeded dimensions -------------------------------------------------
    def dim_industry_ai(self) -> DataFrame:
        return seeded(self.spark, "Dim_IndustryAI", INDUSTRY_AI_STAGES)

    def dim_job_displacement(self) -> DataFrame:
        return seeded(self.spark, "Dim_JobDisplacement", DISPLACEMENT_LEVELS)

    def dim_ai_level(self) -> DataFrame:
        return seeded(self.spark, "Dim_AI_Level", AI_LEVELS)

    def dim_skill(self) -> DataFrame:
        return seeded(self.spark, "Dim_Skill", SKILLS)

    def bridge_declared(self) -> DataFrame:
        """The bridge table as declared: typed, keyed on the pair, and empty."""
        return self.spark.createDataFrame([], TABLES["Bridge_Skill_JobPosting"][0])

    # ---- derived dimensions ------------------------------------------------
    def dim_year(self, strict: bool = True) -> DataFrame:
        """One row per posting year with its era; the key is the year minus 2010.

        With ``strict`` a NULL year or one before 2010 fails the job, as the
        unsigned, not-null key cannot hold it.
        """
        years = self.postings.select("posting_year").distinct()
        y = F.col("posting_year")
        if strict:
            ok = y.isNotNull() & (y >= F.lit(2010))
            years = years.where(
                F.when(ok, F.lit(True)).otherwise(
                    F.raise_error(F.concat(F.lit("posting year outside 2010 and later: "), F.coalesce(y.cast("string"), F.lit("NULL"))))
                )
            )
        return years.select(year_key(y).alias("Year_Key"), y.alias("posting_year"), ai_period(y).alias("AI_Period"))

    def ranked(self, name: str) -> RankedDimension:
        if name not in self._ranked:
            _, key, cols = RANKED[name]
            self._ranked[name] = ranked_dimension(self.postings, cols, key)
        return self._ranked[name]

    def dim_geography(self) -> DataFrame:
        return self.ranked("geography").rows

    def dim_company(self) -> DataFrame:
        rows = self.ranked("company").rows
        return rows.select("Company_Key", "company_name", first_word("company_name").alias("company_group"))

    def dim_industry(self) -> DataFrame:
        return self.ranked("industry").rows

    def dim_job_title(self) -> DataFrame:
        return self.ranked("job_title").rows

    def dim_seniority_level(self) -> DataFrame:
        return self.ranked("seniority").rows

    def dimension(self, table: str) -> DataFrame:
        return {
            "Dim_Year": lambda: self.dim_year(strict=False),
            "Dim_Geography": self.dim_geography,
            "Dim_Company": self.dim_company,
            "Dim_Industry": self.dim_industry,
            "Dim_IndustryAI": self.dim_industry_ai,
            "Dim_JobTitle": self.dim_job_title,
            "Dim_JobDisplacement": self.dim_job_displacement,
            "Dim_SeniorityLevel": self.dim_seniority_level,
            "Dim_Skill": self.dim_skill,
            "Dim_AI_Level": self.dim_ai_level,
        }[table]()

    @cached_property
    def stage_map(self) -> DataFrame:
        """Every raw stage spelling that matches a seeded stage, with its key."""
        seeds = self.dim_industry_ai().select("IndustryAi_Key", text_key(STAGE).alias("_k"))
        spellings = self.postings.select(STAGE).distinct().where(F.col(STAGE).isNotNull())
        # Three seeded rows: broadcasting them is always bounded.
        mapping = spellings.withColumn("_k", text_key(STAGE)).join(F.broadcast(seeds), "_k")
        return written(mapping.select(STAGE, "IndustryAi_Key"), "stages")

    # ---- facts --------------------------------------------------------------
    def fact_condition(self) -> Column:
        """Rows whose year and text lookups can match (all compared values non-NULL)."""
        cond = F.col("posting_year").isNotNull()
        for name in RANKED:
            for c in LOOKUP_COLUMNS[name]:
                cond = cond & F.col(c).isNotNull()
        return cond & F.col(STAGE).isNotNull()

    def facts(self, keys: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
        """Fact rows, without ``Job_Key``.

        ``keys`` names the ranked lookups to resolve (default: all five); the
        rows are the same whichever are chosen. ``keep`` passes staged columns
        through (for example ``record_id`` or skill flags). The raw measures
        stay available as ``raw_<column>`` when asked for in ``keep``.
        """
        keys = list(RANKED) if keys is None else keys
        keep = keep or []
        f = self.postings.where(self.fact_condition())
        f = lookup(f, self.stage_map, [STAGE])
        for name in keys:
            dim = self.ranked(name)
            f = lookup(f, dim.key_map, dim.columns)
        y = F.col("posting_year")
        cols = [
            label_to_key(DISPLACEMENT_LEVELS, risk_level("automation_risk_score")).alias("JobDisp_key"),
            label_to_key(AI_LEVELS, intensity_level("ai_intensity_score")).alias("AI_Level_Key"),
            F.col("IndustryAi_Key"),
        ]
        for name in ["seniority", "job_title", "industry", "company", "geography"]:
            if name in keys:
                cols.append(F.col(KEY_OF[name]))
        cols += [
            year_key(y).alias("Year_Key"),
            F.col("job_id"),
            y.alias("posting_year"),
            ai_mentioned_flag("ai_mentioned").alias("ai_mentioned"),
            *conform_measures(),
        ]
        passthrough = []
        for c in keep:
            if c.startswith("raw_"):
                passthrough.append(F.col(c[4:]).alias(c))
            else:
                passthrough.append(F.col(c))
        return f.select(*cols, *passthrough)

    def numbered_facts(self, keep: list[str] | None = None, keys: list[str] | None = None) -> DataFrame:
        """All fact columns with ``Job_Key`` 1..N: by job_id (NULL first), then the other columns.

        The numbering reads a table it wrote, so the result can be read twice.
        ``keys`` names the ranked lookups to resolve, as in ``facts``; the columns
        of the others are left out, and ``Job_Key`` is the same whichever are chosen.
        """
        keep = list(keep or [])
        tiebreak = ["record_id"] if "record_id" in self.postings.columns else []
        # Keys rank their texts, so texts put facts in the same order as keys that were not looked up.
        texts = {KEY_OF[name]: LOOKUP_COLUMNS[name] for name in RANKED if keys is not None and name not in keys}
        extra = [c for c in [*tiebreak, *[c for some in texts.values() for c in some]] if c not in keep]
        f = self.facts(keys=keys, keep=keep + extra)
        rest = [c for c in FACT_COLUMNS[1:] if c != "job_id"]
        # Rows equal in every fact column may still differ in the skills kept with them.
        rest += tiebreak or [c for c in keep if c not in rest]
        compared = [x for c in ["job_id", *rest] for x in ([text_key(t) for t in texts[c]] if c in texts else [F.col(c)])]
        order = [c.asc_nulls_first() for c in compared]
        # More postings make more partitions, not larger ones, as each is sorted in memory.
        partitions = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), self.postings.count() // SORTED_ROWS)
        numbered = dense_keys(f, order, "Job_Key", partitions)
        return numbered.select(*[c for c in FACT_COLUMNS if c not in texts], *keep)

    def fact_job_posting(self, check: bool = True, keep: list[str] | None = None) -> DataFrame:
        """The posting fact; fails when two facts share a job_id under the collation."""
        facts = self.numbered_facts(keep=keep)
        if check:
            assert_unique_job_ids(facts)
        return facts

    def skill_bridge(self, facts: DataFrame | None = None) -> DataFrame:
        """One row per fact and skill it is flagged with (flag equal to 1)."""
        if facts is None:
            facts = self.numbered_facts(keep=SKILL_COLUMNS)
        return skill_links(facts, "Job_Key")


def flagged_skill_keys() -> Column:
    """Array of the Skill_Keys whose flag column equals 1 on this row."""
    keys = [F.when(F.col(c) == 1, F.lit(k).cast("long")) for (k, _, _), c in zip(SKILLS, SKILL_COLUMNS)]
    return F.filter(F.array(*keys), lambda x: x.isNotNull())


def skill_links(rows: DataFrame, id_col: str, keep: list[str] | None = None) -> DataFrame:
    """Explode each row's flagged skills into (id, Skill_Key) rows; unflagged rows give none."""
    keep = keep or []
    return rows.select(id_col, *keep, F.explode(flagged_skill_keys()).alias("Skill_Key"))


def job_id_duplicates(facts: DataFrame) -> DataFrame:
    """Collation groups of non-NULL job_id held by more than one fact."""
    ids = binary_text_key(facts.where(F.col("job_id").isNotNull()).select("job_id"), "job_id", "_k").withColumn("_h", F.xxhash64("_k"))
    # Hashes are short to shuffle and count; only ids whose hash comes again are compared as text.
    repeated = written(ids.groupBy("_h").count().where(F.col("count") > 1).select("_h"), "repeated-ids")
    exact = ids.join(repeated, "_h", "left_semi").groupBy("_k").agg(F.min("job_id").alias("job_id"), F.count(F.lit(1)).alias("rows"))
    return exact.where(F.col("rows") > 1).select("job_id", "rows")


def assert_unique_job_ids(facts: DataFrame) -> None:
    dup = job_id_duplicates(facts).limit(1).collect()
    if dup:
        raise ValueError(f"duplicate job_id among facts: {dup[0]['job_id']!r} ({dup[0]['rows']} rows)")

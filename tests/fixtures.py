"""Small hand-made staged postings with known warehouse results.

Every row is invented for the tests. Each pins one rule: case, accent and
trailing-space variants that merge, band edges before and after rounding,
NULLs that drop a posting, an unknown adoption stage, and a NULL job id.
"""

from __future__ import annotations

import datetime
from decimal import Decimal as D

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from jobstar.schema import RAW_FIELDS, SKILL_COLUMNS

STAGED_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType())]
    + RAW_FIELDS
    + [T.StructField("source_file", T.StringType()), T.StructField("ingested_at", T.TimestampType())]
)

# job_id, year, country, region, company, industry, title, seniority, stage, ai_mentioned, intensity, salary, change, risk
GOLDEN_ROWS = [
    ("j01", 2010, "Kenya", "Africa", "Acme Labs", "Tech", "Analyst", "Junior", "Emerging", "TRUE", D("0.204"), D("50000"), D("1.5"), D("0.70")),
    ("j02", 2015, "Kenya", "Africa", "ACME LABS", "Tech", "Analyst", "Senior", "Growing", "True", D("0.205"), D("60000.5"), D("-2.25"), D("0.69996")),
    ("j03", 2016, "Peru", "Americas", "Solo", "Finance", "Engineer", "Mid", "mature", "1", D("0.654"), D("70000"), D("3.14159"), D("0.40")),
    ("j04", 2021, "Perú", "Americas", "Diaz, Lee and Co", "Finance ", "Engineer", "Mid", "Mature", "FALSE", D("0.655"), D("80000"), D("0"), D("0.3999")),
    ("j05", 2022, "Peru", "Andes", "beta works", "Tech", "Clerk", "Junior", "Growing", "yes", None, None, None, None),
    ("j06", 2025, None, "Africa", "Solo", "Tech", "Clerk", "Junior", "Growing", "0", D("0.5"), D("40000"), D("1"), D("0.5")),
    ("j07", 2025, "Kenya", "Africa", "Solo", "Retail", "Clerk", "Junior", "Declining", "0", D("0.5"), D("40000"), D("1"), D("0.5")),
    (None, 2022, "Kenya", "Africa", "Solo", "Tech", "Clerk", "Junior", "Emerging", None, D("0"), D("30000"), D("0"), D("0")),
]

# Skill flags per row: a few set, one NULL and one stray value that must not link.
GOLDEN_SKILLS = {
    0: {"skill_python": 1, "skill_sql": 1},
    1: {"skill_llms": 1, "skill_python": None},
    2: {"skill_nlp": 2, "skill_statistics": 1},
    7: {"skill_machine_learning": 1},
}


def staged(spark: SparkSession, rows=None, skills=None) -> DataFrame:
    rows = GOLDEN_ROWS if rows is None else rows
    skills = GOLDEN_SKILLS if skills is None else skills
    base = datetime.datetime(2026, 1, 1)
    out = []
    for i, r in enumerate(rows):
        flags = [skills.get(i, {}).get(c, 0) for c in SKILL_COLUMNS]
        out.append((i + 1, *r, *flags, f"export_{i % 2}.csv", base + datetime.timedelta(days=i)))
    return spark.createDataFrame(out, STAGED_SCHEMA)

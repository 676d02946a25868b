"""Column lists, declared warehouse schemas and the seeded dimension rows."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 posting columns the load reads, in staging order.
POSTING_COLUMNS = [
    "job_id",
    "posting_year",
    "country",
    "region",
    "company_name",
    "industry",
    "job_title",
    "seniority_level",
    "industry_ai_adoption_stage",
    "ai_mentioned",
    "ai_intensity_score",
    "salary_usd",
    "salary_change_vs_prev_year_percent",
    "automation_risk_score",
]

# Skill dimension rows (Skill_Key, Skill_Name, Skill_Type) as the warehouse seeds them.
SKILLS = [
    (1, "Business Analysis", "Core"),
    (2, "Cloud Computing", "Core"),
    (3, "Communication", "Core"),
    (4, "Data Analysis", "Core"),
    (5, "Project Management", "Core"),
    (6, "Python", "Core"),
    (7, "Research", "Core"),
    (8, "SQL", "Core"),
    (9, "Software Engineering", "Core"),
    (10, "Statistics", "Core"),
    (11, "LLMs", "AI"),
    (12, "MLOps", "AI"),
    (13, "NLP", "AI"),
    (14, "Computer Vision", "AI"),
    (15, "Deep Learning", "AI"),
    (16, "Generative AI", "AI"),
    (17, "Machine Learning", "AI"),
    (18, "Reinforcement Learning", "AI"),
]

# One 0/1 flag column per skill, in Skill_Key order: skill_ plus the snake-cased name.
SKILL_COLUMNS = [
    "skill_" + name.lower().replace(" ", "_") for _, name, _ in SKILLS
]

# Industry AI adoption stage rows (IndustryAi_Key, industry_ai_adoption_stage).
INDUSTRY_AI_STAGES = [(1, "Emerging"), (2, "Growing"), (3, "Mature")]

# Job displacement risk level rows (JobDisp_key, ai_job_displacement_risk_level).
DISPLACEMENT_LEVELS = [(1, "High Risk"), (2, "Medium Risk"), (3, "Low Risk")]

# AI intensity level rows (AI_Level_Key, ai_intensity_level); keys are not in intensity order.
AI_LEVELS = [(1, "Low"), (2, "High"), (3, "Medium")]

DECIMAL_IN = T.DecimalType(20, 10)

# Staged posting columns with the types the load reads them as.
RAW_FIELDS = [
    T.StructField("job_id", T.StringType()),
    T.StructField("posting_year", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("seniority_level", T.StringType()),
    T.StructField("industry_ai_adoption_stage", T.StringType()),
    T.StructField("ai_mentioned", T.StringType()),
    T.StructField("ai_intensity_score", DECIMAL_IN),
    T.StructField("salary_usd", DECIMAL_IN),
    T.StructField("salary_change_vs_prev_year_percent", DECIMAL_IN),
    T.StructField("automation_risk_score", DECIMAL_IN),
] + [T.StructField(c, T.IntegerType()) for c in SKILL_COLUMNS]

RAW_SCHEMA = T.StructType(RAW_FIELDS)
RAW_COLUMNS = [f.name for f in RAW_FIELDS]

LONG = T.LongType()
STR = T.StringType()

# Declared output tables: name -> (schema, primary key columns).
TABLES: dict[str, tuple[T.StructType, list[str]]] = {
    "Dim_Year": (
        T.StructType([
            T.StructField("Year_Key", LONG),
            T.StructField("posting_year", T.IntegerType()),
            T.StructField("AI_Period", STR),
        ]),
        ["Year_Key"],
    ),
    "Dim_Geography": (
        T.StructType([
            T.StructField("Geo_Key", LONG),
            T.StructField("country", STR),
            T.StructField("region", STR),
        ]),
        ["Geo_Key"],
    ),
    "Dim_Company": (
        T.StructType([
            T.StructField("Company_Key", LONG),
            T.StructField("company_name", STR),
            T.StructField("company_group", STR),
        ]),
        ["Company_Key"],
    ),
    "Dim_Industry": (
        T.StructType([T.StructField("Industry_Key", LONG), T.StructField("industry", STR)]),
        ["Industry_Key"],
    ),
    "Dim_IndustryAI": (
        T.StructType([
            T.StructField("IndustryAi_Key", LONG),
            T.StructField("industry_ai_adoption_stage", STR),
        ]),
        ["IndustryAi_Key"],
    ),
    "Dim_JobTitle": (
        T.StructType([T.StructField("JobTitle_Key", LONG), T.StructField("job_title", STR)]),
        ["JobTitle_Key"],
    ),
    "Dim_JobDisplacement": (
        T.StructType([
            T.StructField("JobDisp_key", LONG),
            T.StructField("ai_job_displacement_risk_level", STR),
        ]),
        ["JobDisp_key"],
    ),
    "Dim_SeniorityLevel": (
        T.StructType([
            T.StructField("SeniorityLevel_Key", LONG),
            T.StructField("seniority_level", STR),
        ]),
        ["SeniorityLevel_Key"],
    ),
    "Dim_Skill": (
        T.StructType([
            T.StructField("Skill_Key", LONG),
            T.StructField("Skill_Name", STR),
            T.StructField("Skill_Type", STR),
        ]),
        ["Skill_Key"],
    ),
    "Dim_AI_Level": (
        T.StructType([
            T.StructField("AI_Level_Key", LONG),
            T.StructField("ai_intensity_level", STR),
        ]),
        ["AI_Level_Key"],
    ),
    "Fact_JobPosting": (
        T.StructType([
            T.StructField("Job_Key", LONG),
            T.StructField("JobDisp_key", LONG),
            T.StructField("AI_Level_Key", LONG),
            T.StructField("IndustryAi_Key", LONG),
            T.StructField("SeniorityLevel_Key", LONG),
            T.StructField("JobTitle_Key", LONG),
            T.StructField("Industry_Key", LONG),
            T.StructField("Company_Key", LONG),
            T.StructField("Geo_Key", LONG),
            T.StructField("Year_Key", LONG),
            T.StructField("job_id", STR),
            T.StructField("posting_year", T.IntegerType()),
            T.StructField("ai_mentioned", T.IntegerType()),
            T.StructField("ai_intensity_score", T.DecimalType(10, 2)),
            T.StructField("salary_usd", T.IntegerType()),
            T.StructField("salary_change_vs_prev_year_percent", T.DecimalType(10, 4)),
            T.StructField("ai_job_displacement_risk_score", T.DecimalType(10, 4)),
        ]),
        ["Job_Key"],
    ),
    "Bridge_Skill_JobPosting": (
        T.StructType([T.StructField("Job_Key", LONG), T.StructField("Skill_Key", LONG)]),
        ["Job_Key", "Skill_Key"],
    ),
}

TABLE_ORDER = list(TABLES)
FACT_COLUMNS = TABLES["Fact_JobPosting"][0].names

# Declared text widths, in characters, per (table, column).
TEXT_WIDTHS = {
    ("Dim_Year", "AI_Period"): 20,
    ("Dim_Geography", "country"): 100,
    ("Dim_Geography", "region"): 100,
    ("Dim_Company", "company_name"): 100,
    ("Dim_Company", "company_group"): 50,
    ("Dim_Industry", "industry"): 100,
    ("Dim_IndustryAI", "industry_ai_adoption_stage"): 20,
    ("Dim_JobTitle", "job_title"): 100,
    ("Dim_JobDisplacement", "ai_job_displacement_risk_level"): 20,
    ("Dim_SeniorityLevel", "seniority_level"): 30,
    ("Dim_Skill", "Skill_Name"): 100,
    ("Dim_Skill", "Skill_Type"): 10,
    ("Dim_AI_Level", "ai_intensity_level"): 10,
    ("Fact_JobPosting", "job_id"): 36,
}

# Declared NOT NULL columns beyond the primary keys.
NOT_NULL_EXTRA = {"Dim_Year": ["posting_year", "AI_Period"]}

"""Runnable jobs: each reads the tables it needs from a data folder and returns its result.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the
Parquet tables ``job_postings``, ``posting_revisions`` and ``posting_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstar.functions.measures import (
    ai_mentioned_flag as flag_expr,
    conform_measures as conform_exprs,
    fits_all,
    intensity_level,
    risk_level,
)
from jobstar.operators import revisions as rev
from jobstar.plans import append, changes, deliveries, load, models, openings, quality, reports, reskilling, similar_names, undominated, vintages
from jobstar.plans.warehouse import Warehouse
from jobstar.schema import FACT_COLUMNS, SKILL_COLUMNS
from jobstar.sources.postings import raw_data as stage_raw
from jobstar.sources import posting_files
from jobstar.sources.postings import read_lines, read_postings, read_revisions
from jobstar.session import new_work_dir, table_path
from jobstar.streaming import jobs as streams


def _warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(read_postings(spark, data_dir))


# ---- staging and dimensions ----------------------------------------------------
def raw_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged postings under the load's column names (14 posting columns, 18 skill flags)."""
    return stage_raw(read_postings(spark, data_dir))


def dim_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per posting year with its AI era; the key is the year minus 2010."""
    return _warehouse(spark, data_dir).dim_year()


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (country, region) pairs under the collation, keyed 1..N in collation order, NULL first."""
    return _warehouse(spark, data_dir).dim_geography()


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct companies under the collation, keyed in collation order, with the company group (first word)."""
    return _warehouse(spark, data_dir).dim_company()


def dim_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct industries under the collation, keyed in collation order."""
    return _warehouse(spark, data_dir).dim_industry()


def dim_job_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct job titles under the collation, keyed in collation order."""
    return _warehouse(spark, data_dir).dim_job_title()


def dim_seniority_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct seniority levels under the collation, keyed alphabetically."""
    return _warehouse(spark, data_dir).dim_seniority_level()


def dim_industry_ai(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three seeded adoption stages."""
    return _warehouse(spark, data_dir).dim_industry_ai()


def dim_job_displacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three seeded displacement risk levels."""
    return _warehouse(spark, data_dir).dim_job_displacement()


def dim_ai_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three seeded AI intensity levels (keys not in intensity order)."""
    return _warehouse(spark, data_dir).dim_ai_level()


def dim_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eighteen seeded skills, ten core and eight AI."""
    return _warehouse(spark, data_dir).dim_skill()


def bridge_skill_job_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bridge table exactly as declared by the load: typed and empty."""
    return _warehouse(spark, data_dir).bridge_declared()


# ---- fact and bridge -------------------------------------------------------------
def fact_job_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posting fact, checked for unique job ids, written and read back."""
    return load.written_fact(read_postings(spark, data_dir)).select(*FACT_COLUMNS)


def skill_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filled posting-to-skill bridge, written and read back."""
    wh = _warehouse(spark, data_dir)
    facts = wh.fact_job_posting(keep=SKILL_COLUMNS)
    path = new_work_dir(spark, "bridge")
    wh.skill_bridge(facts).write.parquet(path)
    return spark.read.parquet(path)


# ---- per-posting expressions -----------------------------------------------------
def ai_mentioned_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged posting's free-text AI flag normalised to 0 or 1."""
    p = read_postings(spark, data_dir)
    return p.select("record_id", "ai_mentioned", flag_expr("ai_mentioned").alias("flag"))


def intensity_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged posting's intensity band, on the score rounded to two places."""
    p = read_postings(spark, data_dir)
    return p.select("record_id", "ai_intensity_score", intensity_level("ai_intensity_score").alias("ai_intensity_level"))


def risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged posting's displacement risk band, on the unrounded score."""
    p = read_postings(spark, data_dir)
    return p.select(
        "record_id",
        "automation_risk_score",
        risk_level("automation_risk_score").alias("ai_job_displacement_risk_level"),
    )


def conform_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged posting's measures in the fact's types, and whether all fit."""
    p = read_postings(spark, data_dir)
    return p.select("record_id", *conform_exprs(), fits_all().alias("fits"))


# ---- reports over the fact ---------------------------------------------------------
def role_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job titles ranked by mean automation risk, with High Risk share."""
    return reports.role_exposure(_warehouse(spark, data_dir))

def role_augmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job title, the share of postings AI augments (notable intensity, not High Risk)."""
    return reports.role_augmentation(_warehouse(spark, data_dir))

def top_exposed_titles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the five titles with the highest mean risk among titles with 20+ scored facts."""
    return reports.top_exposed_titles_by_year(_warehouse(spark, data_dir))

def ai_mention_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting year, how many facts mention AI."""
    return reports.ai_mention_rate_by_year(_warehouse(spark, data_dir))

def industry_stage_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """AI intensity per industry and adoption stage."""
    return reports.industry_stage_intensity(_warehouse(spark, data_dir))

def company_ai_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: AI mentions, AI-skill demand and active years."""
    return reports.company_ai_adoption(_warehouse(spark, data_dir))

def company_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies rolled up to their company group."""
    return reports.company_group_summary(_warehouse(spark, data_dir))

def top_companies_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten companies with the most facts per year."""
    return reports.top_companies_by_year(_warehouse(spark, data_dir))

def salary_change_by_risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary change and share of pay cuts per risk band and year."""
    return reports.salary_change_by_risk_band(_warehouse(spark, data_dir))

def geography_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automation risk and pay per country and region."""
    return reports.geography_risk(_warehouse(spark, data_dir))

def seniority_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk-band mix and pay per seniority level."""
    return reports.seniority_risk_profile(_warehouse(spark, data_dir))

def salary_by_intensity_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary count, mean and exact lower median per AI intensity band."""
    return reports.salary_by_intensity_band(_warehouse(spark, data_dir))

def salary_median_by_seniority_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median, minimum and maximum salary per seniority level and year."""
    return reports.salary_median_by_seniority_year(_warehouse(spark, data_dir))

def approx_salary_quantiles_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate salary quartiles per job title from a quantile sketch."""
    return reports.approx_salary_quantiles_by_title(_warehouse(spark, data_dir))

def approx_distinct_companies_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct companies and titles per year (HyperLogLog++)."""
    return reports.approx_distinct_companies_by_year(_warehouse(spark, data_dir))

def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts whose salary lies beyond three interquartile ranges of their title's quartiles."""
    return reports.salary_outliers(_warehouse(spark, data_dir))

def intensity_risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and pay over intensity level x risk level, with subtotals and total."""
    return reports.intensity_risk_matrix(_warehouse(spark, data_dir))

def posting_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings, AI mention share and pay over the full cube of era, region and industry."""
    return reports.posting_cube(_warehouse(spark, data_dir))

def skill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per skill and year: linked facts, share of the year's facts and change from the previous year."""
    return reports.skill_trend(_warehouse(spark, data_dir))

def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary of facts with each skill against those without."""
    return reports.skill_salary_premium(_warehouse(spark, data_dir))

def risk_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean automation risk of facts with and without each skill."""
    return reports.risk_by_skill(_warehouse(spark, data_dir))

def skill_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of skills asked for together, with support and lift."""
    return reports.skill_cooccurrence(_warehouse(spark, data_dir))

def skill_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent skill sets and rules X -> y by support and confidence."""
    return reports.skill_association_rules(_warehouse(spark, data_dir))


# ---- data quality and reconciliation -----------------------------------------------------
def rejected_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged postings the fact load drops, with every failed lookup."""
    return quality.rejected_postings(read_postings(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: input rows = facts + rejected rows."""
    return quality.load_reconciliation(_warehouse(spark, data_dir))


def source_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: rows staged, loaded, rejected and missing an id."""
    return quality.source_file_audit(_warehouse(spark, data_dir))


def rejects_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per ingestion day and failed lookup."""
    return quality.rejects_by_day(read_postings(spark, data_dir))


def late_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting year, rows staged 180+ days after the year ended."""
    return quality.late_postings(read_postings(spark, data_dir))


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged text longer than the warehouse column that holds it."""
    return quality.check_lengths(read_postings(spark, data_dir))


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged years and measures the warehouse types cannot hold."""
    return quality.check_ranges(read_postings(spark, data_dir))


def check_job_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job ids shared by several staged rows under the collation."""
    return quality.check_job_id_unique(read_postings(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings merged into each dimension value."""
    return quality.spelling_variants(read_postings(spark, data_dir))


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged column: rows, NULLs, distinct values and extremes."""
    return quality.input_profile(read_postings(spark, data_dir))


def new_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each dimension value first appeared in the staged postings."""
    return quality.new_dimension_members(read_postings(spark, data_dir))


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared constraint of the twelve tables, as violations."""
    return quality.constraint_report(load.Build(read_postings(spark, data_dir)))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or NULL primary keys in the twelve tables."""
    return quality.check_primary_keys(load.Build(read_postings(spark, data_dir)))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in columns declared NOT NULL."""
    return quality.check_not_null(load.Build(read_postings(spark, data_dir)))


def fact_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact and bridge keys that resolve to no dimension row."""
    return quality.fact_key_integrity(load.Build(read_postings(spark, data_dir)))


def dimension_key_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each ranked dimension's keys run densely 1..N."""
    return quality.dimension_key_density(load.Build(read_postings(spark, data_dir)))


# ---- trends for market reports ---------------------------------------------------------------
def employer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each year's postings are concentrated on the largest employers."""
    return reports.employer_concentration(_warehouse(spark, data_dir))


def salary_trend_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median salary per job title and year, with its change."""
    return reports.salary_trend_by_title(_warehouse(spark, data_dir))


def title_risk_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each title's mean automation risk between its first and last year."""
    return reports.title_risk_drift(_warehouse(spark, data_dir))


def similar_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employers that are probably one company with a mistyped name, for review."""
    return similar_names.similar_employers(_warehouse(spark, data_dir))


def reskilling_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safer job titles with similar skills for each title at risk, and the skill to add."""
    return reskilling.reskilling_paths(_warehouse(spark, data_dir))


def undominated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles that no other title of their seniority level beats in pay, safety and demand."""
    return undominated.undominated_titles(_warehouse(spark, data_dir))


def employer_pay_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employer's pay against what others pay for the same jobs."""
    return reports.employer_pay_ratio(_warehouse(spark, data_dir))


def risk_change_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's change in mean automation risk: within job titles, and by demand moving between them."""
    return reports.risk_change_sources(_warehouse(spark, data_dir))


# ---- loads and exports ---------------------------------------------------------------------
def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checked, all-or-nothing load of the twelve tables, with row counts."""
    return load.warehouse_load(read_postings(spark, data_dir))


LOADED_UNTIL = "2016-01-01 00:00:00"


def warehouse_append(spark: SparkSession, data_dir: str, loaded_until: str = LOADED_UNTIL) -> DataFrame:
    """The facts after postings staged from ``loaded_until`` (UTC) on are added to a warehouse of the earlier ones."""
    postings, base = read_postings(spark, data_dir), new_work_dir(spark, "growing")
    early = F.col("ingested_at") < F.lit(f"{loaded_until}+00:00").cast("timestamp")
    load.warehouse_load(postings.where(early), base)
    return append.warehouse_append(postings.where(~early), base)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the twelve tables to CSV and prove they read back unchanged."""
    return load.csv_round_trip(read_postings(spark, data_dir))


def fact_by_year_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact written partitioned by posting year, with each partition's rows and key range."""
    return load.fact_by_year_partitions(read_postings(spark, data_dir))


# ---- delivered CSV files ------------------------------------------------------------------------
def ingest_posting_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, typed postings from the delivered CSV lines, written and read back."""
    work = new_work_dir(spark, "ingest")
    posting_files.ingest(read_lines(spark, data_dir), work)
    return posting_files.ingested(spark, work)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of the file ingest: failing lines with the first rule they break."""
    work = new_work_dir(spark, "ingest")
    posting_files.ingest(read_lines(spark, data_dir), work)
    return posting_files.quarantined(spark, work)


def file_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines read, accepted, quarantined, blank, and the header verdict."""
    lines = read_lines(spark, data_dir)
    return posting_files.file_report(lines, posting_files.parsed_lines(lines))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files whose data lines repeat another file's exactly."""
    return posting_files.redelivered(read_lines(spark, data_dir))


def load_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """A warehouse load straight from the delivered files, with an account of every file."""
    return deliveries.load_delivered_files(read_lines(spark, data_dir))


# ---- revision feed -------------------------------------------------------------------------------
SNAPSHOT_AS_OF = "2020-01-01 00:00:00"


def _written(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def apply_posting_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current posting set after merging the revision feed, written as a table."""
    cur = rev.current_postings(read_postings(spark, data_dir), read_revisions(spark, data_dir))
    return _written(cur, "current_postings")


def posting_snapshot_as_of(spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """The posting set as it stood at ``as_of`` (UTC), written as its own table."""
    moment = F.lit(f"{as_of}+00:00").cast("timestamp")
    cur = rev.current_postings(read_postings(spark, data_dir), read_revisions(spark, data_dir), as_of=moment)
    return _written(cur, "snapshot")


def posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each posting with validity intervals."""
    return rev.history(read_postings(spark, data_dir), read_revisions(spark, data_dir))


def open_postings_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings open in each industry at the end of every day on which that changes."""
    return openings.open_postings_over_time(posting_history(spark, data_dir))


def restated_year_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each posting year's figures as they stood at the end of every calendar year."""
    return vintages.restated_year_figures(read_postings(spark, data_dir), read_revisions(spark, data_dir))


def stage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings whose industry moved to another AI adoption stage between revisions."""
    versions = rev.history(read_postings(spark, data_dir), read_revisions(spark, data_dir), rev.STAGE_VALUES)
    return rev.stage_changes(versions)


def revision_activity_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts, deletes and postings touched per ISO week of the change feed."""
    return rev.activity_by_week(read_revisions(spark, data_dir))


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the whole warehouse from the postings current after the revision feed."""
    current = apply_posting_revisions(spark, data_dir).drop("changed_at")
    return load.warehouse_load(current)


def refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facts that a refresh from revised postings adds, drops or changes, and in which columns."""
    return changes.refresh_changes(read_postings(spark, data_dir), apply_posting_revisions(spark, data_dir))


# ---- streams -----------------------------------------------------------------------------------
def stream_revision_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed as a stream, each revision passed on once."""
    work = new_work_dir(spark, "revision_dedup")
    return streams.revision_dedup(spark, table_path(data_dir, "posting_revisions"), f"{work}/feed", f"{work}/checkpoint")


def stream_posting_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current posting set kept up to date from the revision stream."""
    work = new_work_dir(spark, "revision_merge")
    return streams.posting_revisions_merge(
        spark, read_postings(spark, data_dir), table_path(data_dir, "posting_revisions"), f"{work}/current", f"{work}/checkpoint"
    )


def stream_market_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current postings, pay and risk per year and industry, kept up to date from the revision stream."""
    work = new_work_dir(spark, "market_dashboard")
    return streams.market_dashboard(
        spark, read_postings(spark, data_dir), table_path(data_dir, "posting_revisions"), f"{work}/current", f"{work}/checkpoint"
    )


def stream_ingest_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged postings per UTC ingestion day, as a streaming aggregation."""
    work = new_work_dir(spark, "volume_by_day")
    return streams.ingest_volume_by_day(spark, table_path(data_dir, "job_postings"), f"{work}/days", f"{work}/checkpoint")


def stream_first_seen_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival and copy count of each job id, as streaming state."""
    work = new_work_dir(spark, "first_seen")
    return streams.first_seen_postings(spark, table_path(data_dir, "job_postings"), f"{work}/ids", f"{work}/checkpoint")


def stream_ingest_posting_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files ingested as a file stream into postings and quarantine."""
    work = new_work_dir(spark, "file_stream")
    return streams.ingest_posting_files(spark, table_path(data_dir, "posting_lines"), f"{work}/ingest", f"{work}/checkpoint")


# ---- models --------------------------------------------------------------------------------------
def salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out salary predictions of a model trained on the other facts."""
    return models.salary_model(_warehouse(spark, data_dir))


def automation_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out risk-band predictions of a classifier trained on the other facts."""
    return models.automation_risk_classifier(_warehouse(spark, data_dir))


def posting_skill_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings segmented into k-means clusters of skill profiles."""
    return models.posting_skill_clusters(_warehouse(spark, data_dir))


def ai_mention_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per industry, the forecast AI-mention share for the next year."""
    return models.ai_mention_forecast(_warehouse(spark, data_dir))

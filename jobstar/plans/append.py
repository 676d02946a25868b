"""Adding newly staged postings to a warehouse without rebuilding it.

Keys that were given out stay: a value that a dimension lacks gets a key above
its largest, and new facts are numbered above all old ones. So an append writes
only the rows that are new, as one more part of the warehouse, and readers see it
once all of them are written. Old rows are read only as far as the new ones
need them: dimensions, the ids of loaded postings, and facts that share a new fact's job id.

One load or append at a time may write to a warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstar.functions.text import text_key
from jobstar.operators.dimension import RankedDimension, collated_groups
from jobstar.operators.keys import binary_text_key, dense_keys, written
from jobstar.operators.lookup import lookup
from jobstar.plans import load
from jobstar.plans.warehouse import RANKED, Warehouse

GROWING = ["Dim_Year", *[table for table, _, _ in RANKED.values()], "Fact_JobPosting", "Bridge_Skill_JobPosting"]


def largest(table: DataFrame, key: str) -> int:
    return table.agg(F.max(key)).first()[0] or 0


class GrowingWarehouse(Warehouse):
    """The rows that ``postings`` add to the tables ``existing``.

    Lookups find old and new dimension rows; the dimensions themselves have the
    new ones only.
    """

    def __init__(self, postings: DataFrame, existing: dict[str, DataFrame]):
        super().__init__(postings)
        self.existing = existing

    def dim_year(self, strict: bool = True) -> DataFrame:
        return super().dim_year(strict).join(self.existing["Dim_Year"].select("Year_Key"), "Year_Key", "left_anti")

    def ranked(self, name: str) -> RankedDimension:
        if name not in self._ranked:
            table, key, columns = RANKED[name]
            keyed = [text_key(c).alias(f"_k{i}") for i, c in enumerate(columns)]
            compared = [f"_k{i}" for i in range(len(columns))]
            old = self.existing[table]
            spellings = self.postings.select(*columns).distinct().select(*columns, *keyed)
            known = written(lookup(spellings, old.select(key, *keyed), compared, how="left", null_safe=True).select(*columns, key), "known-spellings")
            missing = known.where(F.col(key).isNull()).select(*columns)
            added = dense_keys(collated_groups(missing, columns), [F.col(k).asc_nulls_first() for k in compared], key)
            added = added.withColumn(key, F.col(key) + F.lit(largest(old, key)))
            found = lookup(missing.select(*columns, *keyed), added.select(key, *compared), compared, null_safe=True)
            mapping = written(known.where(F.col(key).isNotNull()).union(found.select(*columns, key)), "dimension")
            self._ranked[name] = RankedDimension(key, columns, added.select(key, *columns), mapping)
        return self._ranked[name]

    def numbered_facts(self, keep: list[str] | None = None) -> DataFrame:
        """The new facts, numbered above the old ones."""
        above = F.lit(largest(self.existing["Fact_JobPosting"], "Job_Key"))
        return super().numbered_facts(keep).withColumn("Job_Key", F.col("Job_Key") + above)


def assert_new_job_ids(added: DataFrame, existing: DataFrame) -> None:
    """Fail where an old fact has the job id of a new one, as the warehouse compares text."""
    sides = [df.where(F.col("job_id").isNotNull()).select("job_id", F.lit(old).alias("_old")) for df, old in [(existing, True), (added, False)]]
    ids = binary_text_key(sides[0].unionByName(sides[1]), "job_id", "_k")
    known = ids.where("_old").join(ids.where("not _old").select("_k").distinct(), "_k", "left_semi")
    shared = known.select(F.col("job_id").cast("string").alias("job_id")).limit(5).collect()
    if shared:
        raise ValueError(f"append rejected, facts exist for job ids: {', '.join(repr(r['job_id']) for r in shared)}")


def warehouse_append(postings: DataFrame, base: str) -> DataFrame:
    """Add ``postings`` to the warehouse under ``base``; returns all its facts.

    Rows whose ``record_id`` was loaded before are left out, so a repeated append
    adds nothing. A violated constraint fails the append before anything is
    written, and one that stops halfway leaves the warehouse as it was.
    """
    spark = postings.sparkSession
    existing = load.open_warehouse(spark, base)
    new = written(postings.join(load.loaded_records(spark, base), "record_id", "left_anti"), "new-postings")
    if new.isEmpty():
        return existing["Fact_JobPosting"]
    build = load.Build(new, GrowingWarehouse(new, existing))
    build.check()
    assert_new_job_ids(build.tables["Fact_JobPosting"], existing["Fact_JobPosting"])
    load.write_part({name: build.tables[name] for name in GROWING}, new, base, extends=load.current_folder(spark, base))
    return load.open_warehouse(spark, base)["Fact_JobPosting"]

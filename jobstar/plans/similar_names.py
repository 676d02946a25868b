"""Employers whose names differ by one typing error."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from jobstar.operators.keys import written
from jobstar.plans.warehouse import Warehouse


@F.pandas_udf(StringType())
def plain(names: pd.Series) -> pd.Series:
    """Names in lower case, without accents and trailing spaces; other marks count."""
    return names.map(lambda name: "".join(c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c)[0] != "M").rstrip(" "))


def one_edit_apart(names: DataFrame, key: str, name: str) -> DataFrame:
    """Keys ``a`` < ``b`` of all names that at most one inserted, deleted or replaced character tells apart.

    Two such names are equal once each has lost a character, or one of them has. So every
    name stands under its own digest and those of its forms with one character
    deleted, and only names that share a digest are compared.
    """
    at = F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1)))
    shorter = F.transform(at, lambda i: F.xxhash64(F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))))
    forms = names.select(key, name, F.explode(F.array_distinct(F.array_append(shorter, F.xxhash64(name)))).alias("form"))
    a, b = (forms.select(F.col(key).alias(side), F.col(name).alias(f"{side}_name"), "form") for side in "ab")
    met = a.join(b, "form").where((F.col("a") < F.col("b")) & (F.levenshtein("a_name", "b_name", 1) >= 0))
    return met.select("a", "b").distinct()


def similar_employers(wh: Warehouse) -> DataFrame:
    """Pairs of employers that are probably one with a mistyped name, with the facts of each."""
    companies = wh.dim_company().where(F.col("company_name").isNotNull()).select("Company_Key", "company_name")
    pairs = written(one_edit_apart(companies.select("Company_Key", plain("company_name").alias("plain")), "Company_Key", "plain"), "similar-names")
    facts = wh.facts(keys=["company"]).groupBy("Company_Key").agg(F.count(F.lit(1)).alias("postings"))
    told = companies.join(facts, "Company_Key", "left").fillna(0, ["postings"])
    for side in "ab":
        pairs = pairs.join(told.toDF(side, f"name_{side}", f"postings_{side}"), side)
    return pairs.select(F.col("a").alias("company_a"), F.col("b").alias("company_b"), "name_a", "name_b", "postings_a", "postings_b")

"""The input profile agrees with a pandas profile of the same staged rows."""

from __future__ import annotations

import pandas as pd

from jobstar import tasks


def test_input_profile_matches_pandas(spark, sf001):
    frame = pd.read_parquet(f"{sf001}/job_postings.parquet")
    got = {r["column_name"]: r for r in tasks.input_profile(spark, sf001).collect()}
    assert list(got) and set(got) == set(frame.columns)
    for col in frame.columns:
        values = frame[col].dropna()
        r = got[col]
        assert r["rows"] == len(frame)
        assert r["nulls"] == len(frame) - len(values), col
        assert r["distinct_values"] == values.nunique(), col
        if len(values) and frame[col].dtype == object and isinstance(values.iloc[0], str):
            assert r["min_value"] == min(values) and r["max_value"] == max(values), col

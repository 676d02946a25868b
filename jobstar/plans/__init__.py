"""Composed jobs: the warehouse build, checks, reports, ingest, change feed and models."""

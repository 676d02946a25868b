"""jobstar: a Spark star-schema warehouse for job postings.

The library turns a staged table of job postings into ten dimensions, a
posting fact and a posting-to-skill bridge, and runs data-quality checks,
file ingest, change-feed merges, streams and reports on top of that model.
Every job is a DataFrame plan; nothing is pulled through the driver.
"""

__all__ = ["schema"]

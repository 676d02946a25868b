"""Readers for the staged postings, the revision feed and delivered CSV lines."""

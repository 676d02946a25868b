"""Reusable DataFrame operators: dense keys, collated dimensions, sized lookups, checks and merges."""

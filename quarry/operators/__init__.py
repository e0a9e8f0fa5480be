"""Reusable DataFrame operators: aggregates and merges, top-k, sessions, PageRank."""

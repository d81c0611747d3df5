"""Incremental jobs: monthly scrape merges and streaming review counts."""

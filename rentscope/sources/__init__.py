"""Readers for the market tables, raw scrape files, GeoJSON areas and catalogue pages."""

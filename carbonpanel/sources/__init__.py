"""Schemas and readers for the two upstream data sources."""

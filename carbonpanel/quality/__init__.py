"""Declarative data quality checks, source freshness checks and audits of the landed data."""

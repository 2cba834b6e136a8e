"""Analytical queries over the country-year panel."""

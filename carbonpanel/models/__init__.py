"""The staging, intermediate and mart models, and the country-year panel."""

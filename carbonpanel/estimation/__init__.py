"""Statistical models fitted to the country-year panel."""

"""Jobs that load and maintain the two raw tables."""

"""Storage layer: the warehouse and the shared scratch folder."""

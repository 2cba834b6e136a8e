"""End-to-end pipelines: model builds, the daily job, incremental refreshes and the catalog."""

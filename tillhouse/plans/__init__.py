"""End-to-end pipelines: ingest, validate, rebuild, audit and report."""

"""Table-level jobs: star schema, metrics, audits, report and runs."""

"""Data quality: constraint checks, business-rule guards, audits and dataset profiling."""

"""Data quality audits for provider feeds, master data and pipeline runs."""

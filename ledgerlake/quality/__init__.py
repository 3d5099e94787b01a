"""Data quality checks for Silver and Gold, and audits that diagnose issues and when they began."""

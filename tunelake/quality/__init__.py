"""Data quality rules, validation suites for each layer, and audits for diagnosing failures."""

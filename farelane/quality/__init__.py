"""Data quality: validation suites, failure diagnostics and input audits."""

"""Data quality checks for warehouse tables, and audits for diagnosing their failures."""

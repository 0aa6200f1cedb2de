"""Data quality checks for the API fetches and the export that feed the reports."""

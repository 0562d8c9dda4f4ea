"""Data quality checks for the raw sources, staging and the warehouse, and reconciliation between these layers."""

"""Lightweight models trained and scored on warehouse data with Spark."""

"""Spark ML models that predict categories, spend types and lead times missing from the exports."""

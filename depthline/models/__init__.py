"""Spark ML models trained on order books and their history."""

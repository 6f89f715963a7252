"""Spark ML models trained on the warehouse and the question log."""

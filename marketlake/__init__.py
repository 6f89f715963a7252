"""Data lake, warehouse and analytics for hourly prediction-market snapshots, built on Apache Spark."""

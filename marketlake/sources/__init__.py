"""Data sources and sinks: endpoints, feeds, the raw lake, the warehouse and databases."""

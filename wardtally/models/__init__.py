"""Statistical models that are fitted and scored on Spark."""

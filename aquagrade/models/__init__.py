"""Classification and clustering with Spark ML."""

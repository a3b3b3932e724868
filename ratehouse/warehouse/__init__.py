"""Parquet warehouse tables registered in the Spark catalog."""

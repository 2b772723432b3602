"""Composed jobs: ingestion, catalogue queries and price analytics."""

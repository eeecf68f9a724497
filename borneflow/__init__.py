"""borneflow: batch and streaming jobs that turn overlapping charging-point
feeds into clean, queryable tables (staging, bronze, silver, gold) and
analyses over them, written as Spark DataFrame plans."""

__version__ = "0.1.0"

"""Operators that turn raw web documents into training data for language
models: filters, scans, deduplication, mixing and packing."""

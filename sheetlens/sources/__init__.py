"""Readers for raw sheet tables, CSV files and upload registries."""

"""Readers and writers: input tables, CSV files, datasets, split files, models and run logs."""

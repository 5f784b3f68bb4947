"""Batch jobs. Each reads the feeds, chains operators, and writes tables to an output directory."""

"""Readers and writers for input tables, CSV files, stored tables, model bundles and exports."""

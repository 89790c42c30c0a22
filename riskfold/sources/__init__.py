"""Readers and writers: raw tables, layer stores, CSV exports."""

"""Readers of landed files and tables, and sinks that write the lake."""

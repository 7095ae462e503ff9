"""Readers of captured tables, raw log files and compressed logs."""

"""Readers for the input tables and source CSV exports."""

"""Readers and writers for statistics, panel, uploads and outputs."""

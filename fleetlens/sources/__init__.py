"""Readers, scans and sinks."""

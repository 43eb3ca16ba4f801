"""Readers and writers: explicit-schema table scans, CSV sinks, model files."""

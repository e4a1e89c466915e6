"""Declared schemas, table readers, output storage and shared scratch space."""

"""Schemas, readers and writers for raw exports and the written star."""

"""Readers and writers for input tables, legacy file formats and the service's store."""

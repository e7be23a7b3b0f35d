"""Readers, parsers and writers for stored tables, raw JSON payloads and job outputs."""

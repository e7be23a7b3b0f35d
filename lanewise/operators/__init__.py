"""Relational analyses implemented as DataFrame transformations."""

"""Curation logic, expressed as DataFrame transformations."""

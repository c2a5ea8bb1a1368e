"""Readers for input tables and documents, and writers for stored and published results."""

"""Readers for landed data and writers for the store."""

"""Spark jobs for maintaining, auditing and reporting on versioned e-commerce tables."""

__version__ = "0.1.0"

"""Copies of the input tables with storage layouts optimized for downstream read patterns."""

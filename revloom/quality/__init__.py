"""Data tests, audits of the raw sources, and reconciliations between models."""

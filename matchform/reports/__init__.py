"""Checks, diagnostics and league tables, each returned as a DataFrame."""

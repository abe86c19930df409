"""Readers and writers for raw inputs, CSV exports, published tables and scratch space."""

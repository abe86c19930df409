"""Ingestion of the provider's landed feed into the match table, and audits that reconcile the two."""

"""Scheduled batch jobs. Each job reads from and writes to a ``Workspace``."""

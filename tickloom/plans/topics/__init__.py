"""Reprocessing and audits of the stored tick and metric topics."""

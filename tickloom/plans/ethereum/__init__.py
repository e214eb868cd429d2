"""Ethereum transaction extraction, address profiles and graph analysis."""

"""Readers for the catalog tables and the event topic (batch and stream)."""

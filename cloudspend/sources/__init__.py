"""Readers and writers for the billing tables."""

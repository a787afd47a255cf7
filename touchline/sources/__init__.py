"""Readers for the providers' delivery formats."""

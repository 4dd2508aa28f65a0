"""Reusable DataFrame building blocks of the analyses."""

"""Retail business logic, implemented as DataFrame transformations."""

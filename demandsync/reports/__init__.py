"""Audit and planning reports, implemented as DataFrame transformations."""

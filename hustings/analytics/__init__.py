"""Analytical queries over the tracked ads, implemented as DataFrame transformations."""

"""Reusable relational DataFrame transformations, each designed to handle heavily skewed keys."""

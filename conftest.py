"""Lets pytest import the repository's packages from a checkout."""

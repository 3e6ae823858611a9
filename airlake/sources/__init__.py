"""Readers for the star schema's tables and for landed flight CSV lines."""

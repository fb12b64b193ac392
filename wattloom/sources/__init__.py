"""Readers for the input tables and for the file formats that the feeds use."""

"""Generic DataFrame transformations, independent of feeds and storage."""

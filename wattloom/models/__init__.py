"""Harmonised datasets derived from the batch tables. Models are lazily evaluated and perform no writes."""

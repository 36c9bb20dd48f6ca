"""Readers and decoders for the raw inputs and stored tables."""

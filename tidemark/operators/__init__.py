"""Operators: decoders of the change formats and keyed changelog operators."""

"""Reusable DataFrame transformations, parameterised by keys, rules and dimensions."""

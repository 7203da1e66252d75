"""Storage-agnostic DataFrame transformations, keyed by series."""

"""Operators that prepare training text: sharding, fingerprints, mixing, search, filters, packing."""

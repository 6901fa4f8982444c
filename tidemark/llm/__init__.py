"""Preparation of training text: archives, sharding, packing, scoring, filters and duplicate removal."""

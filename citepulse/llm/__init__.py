"""Preparation of training text: quality, duplicates, mixing, packing, extraction and privacy."""

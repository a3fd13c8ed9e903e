"""Operators for preparing large text corpora: deduplication, mixing, tokenising, packing, archives and search."""

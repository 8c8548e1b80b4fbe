"""Preparation of text corpora: filtering, de-duplication, packing, encoding."""

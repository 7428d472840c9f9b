"""Preparation of training text: filtering, deduplication, masking, mixing, sharding and tokenising of a document corpus."""

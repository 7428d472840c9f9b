"""Column functions: text normalisation, numbers from text, slugs, JSON helpers."""

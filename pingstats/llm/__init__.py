"""Preparing document collections for language-model training: near duplicates, language-model
scores, source mixing, URL and text filters, sharding, exact vector search, page extraction."""

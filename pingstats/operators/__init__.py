"""Lazy DataFrame operators over ping tables."""

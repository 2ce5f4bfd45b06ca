"""Transformations that build and maintain the tables: cleaning, enrichment, merges and history."""

"""Preparing text for language-model training: cleaning, deduplication, mixing, sharding, tokens and scores."""

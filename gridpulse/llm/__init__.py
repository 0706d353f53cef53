"""Operators that turn crawled text into training data: cleaning, deduplication, scoring, tokenising and packing."""

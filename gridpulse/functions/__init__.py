"""Column-level building blocks: text, JSON (VARIANT), time and hashing."""

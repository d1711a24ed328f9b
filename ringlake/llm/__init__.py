"""Text preprocessing for LLM training: extraction, cleaning, deduplication and packing."""

"""Text preprocessing for LLM training: filtering, deduplication, counting and packing."""

"""Text corpus preparation for language model training: archiving, scoring, deduplication and packing."""

"""Text operators for building training corpora: filters, deduplication, tokenising and packing."""

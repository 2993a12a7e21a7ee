"""Training-data operators for text corpora: filtering, de-duplication, scoring, encoding and packing."""

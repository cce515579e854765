"""Preparing text for training language models: filters, deduplication, mixing, packing and archives."""

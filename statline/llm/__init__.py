"""Jobs that prepare text for training language models: filters, near-duplicates, mixing, tokens."""

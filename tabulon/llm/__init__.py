"""Operators that prepare text for training language models: filters, near-duplicate
removal, secret and toxicity scans, tokenisation, language-model scores and packing."""

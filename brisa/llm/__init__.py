"""Preparation of text corpora for language-model training: near-duplicate joins,
repeated-passage removal, quality scoring, mixing, tokenisation and packing."""

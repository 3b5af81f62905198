"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface, and the thin
``run_*`` function that applies it to a folder of tables:
near-duplicate grouping, source mixing, sequence packing, toxicity scoring,
main-text extraction from HTML, sharding, token files, vector search, quality
rules, secret scans, conversation repair, dataset manifests and language-model scores.
"""

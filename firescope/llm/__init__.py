"""Operators for preparing large text corpora: quality, safety, deduplication,
mixing, tokens, language-model scores, page extraction, url rules, vector search."""

"""Operators that prepare text for training language models: token counts,
language and quality classification, near-duplicate links, fingerprints,
licence scans, page extraction, subword encoding, packing and binary-code search."""

"""Operators that prepare a text corpus for training language models.

``topk``             exact inner-product search with a three-phase threshold algorithm
``pii``              PII detection with patterns and a conditional random field
``mixing``           per-domain sampling rates that match target token shares
``decontamination``  benchmark contamination detection with SimHash windows
``quality``          document quality scoring with attention over passages
``token_counts``     document lengths in flat token files
``toxicity``         toxicity scoring after normalising obfuscated spellings
``url_filter``       URL filtering with rules and an exact Bloom filter cascade
``secret_scan``      credential detection, with a random forest to reduce false positives
``near_duplicates``  near-duplicate grouping with SimHash and BK-trees

``jobs`` applies them to a directory of tables. Nothing else in the library imports this package.
"""

"""Text corpus preprocessing for language model training.

=====================  ===================================================================================
``language_id``        language identification with a byte-level bidirectional GRU
``html_extraction``    main content extraction using the maximum-scoring span of words and tags
``line_dedup``         cross-document line deduplication, prefiltered with two Bloom filters
``substring_dedup``    passage deduplication by paragraph digest, with offsets of the removed spans
``near_dedup``         near-duplicate clustering with min-max hashing and exact verification
``winnowing``          positional fingerprints and pairwise text similarity
``decontamination``    benchmark contamination detection using winnowing in Spark SQL
``secret_scan``        credential detection, including weak matches that require related parts nearby
``bpe``                byte-level BPE encoding and decoding as a tree reduction
``token_records``      token ID serialization as checksummed binary records with an offset index
=====================  ===================================================================================

Operators take a DataFrame with ``doc_id`` and ``text`` columns. ``queries`` runs them on a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with tasks and only the submitting machine needs it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

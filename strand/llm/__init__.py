"""Operators that prepare documents for training language models.

Each module holds one operator with a general interface. Most end with a function of
``(spark, data_dir)`` that applies it to a whole table:

- ``lm_scoring``: stupid-backoff language-model scores per document
- ``packing``: token ids packed into fixed-length training rows
- ``toxicity``: sentence-level toxicity learned from document labels
- ``line_dedup``: incremental, reversible removal of lines that many documents share
- ``quality``: a cascade of quality rules ordered by rejection per cost
- ``chat``: conversations cut into budgeted training windows with a loss mask
- ``pieces``: SentencePiece encoding and decoding, giant documents in parallel chunks
- ``simhash``: near-duplicate groups by SimHash fingerprints
- ``decontamination``: benchmark questions found in documents, re-parameterised ones included
- ``licenses``: license texts found by alignment
- ``hard_negatives``: rows of other labels that score almost as high as an anchor's own
- ``manifest``: a Merkle tree over a dataset, with a proof for every row
- ``byte_pairs``: byte-level BPE encoding and decoding
"""

import sys

from pyspark import cloudpickle

# Python functions of these modules travel to the executors with their code, so the
# package needs to be installed on the driver's machine only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

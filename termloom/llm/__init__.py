"""Operators that prepare a corpus for training language models.

========================  =====================================================================
``toxicity``              Find toxic passages and score documents
``quality``               Filter out repetitive and incompressible texts
``personal_data``         Find and redact personal data
``simhash``               Group near-duplicate texts
``embedding_dedup``       Group near-duplicate vectors
``suffix_dedup``          Remove byte strings that occur in an earlier document
``substring_dedup``       Remove repeated occurrences of word sequences
``mixing``                Sample sources to target weights
``pieces``                Encode and decode with a SentencePiece model
``token_counts``          Count SentencePiece tokens without materializing them
``sharding``              Partition linked documents into balanced shards
``hard_negatives``        Mine (anchor, positive, negative) triplets from embeddings
``whitening``             Decorrelate embeddings and scale them to unit variance
========================  =====================================================================

``queries`` applies them to a directory of tables. The rest of the library does not depend on this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

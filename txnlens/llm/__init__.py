"""Operators that prepare text corpora for language-model training.

* ``language_id`` predicts each document's language from compressed sizes.
* ``quality_rules`` measures documents once and applies versioned rule policies.
* ``kneser_ney`` scores documents with an n-gram model of trusted text.
* ``simhash`` groups near-duplicate documents; ``suffix_dedup`` removes repeated passages.
* ``byte_bpe`` encodes and decodes tokens; ``packing`` fills training windows.
* ``sharding`` balances records over shards; ``warc`` writes and reads web archives.
* ``topk`` finds the largest inner products exactly.
* ``mixing`` draws sources to target weights; ``alignment`` matches two tokenizers' tokens.
* ``merkle`` proves each record against one digest of the whole dataset.

Python code of this package that runs inside tasks is shipped with the tasks themselves, so
executors need only the third-party libraries installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

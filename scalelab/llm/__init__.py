"""Operators for preparing language-model training text.

Each module holds one operator and the job that applies it to a whole table:

* ``licenses``        - license notices in documents, by set-similarity join.
* ``quality``         - document quality scores learned from preference pairs.
* ``credentials``     - secrets, judged by how many owners share them.
* ``context_tree``    - text probability under a context-tree weighted byte model.
* ``near_duplicates`` - SimHash groups found with covering bit masks.
* ``decontaminate``   - benchmark passages found in documents despite small edits.
* ``toxicity``        - toxic passages as maximum-scoring word segments.
* ``main_text``       - the article text of web pages.
* ``digests``         - fingerprints from the rarest byte windows.
* ``mixing``          - copies per document so that sources meet target weights.
* ``conversations``   - cheapest edits that mend the structure of chat conversations.
* ``whitening``       - leading components of embeddings, of unit variance.
* ``packing``         - documents cut and packed into sequences of one length.

Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry their code along, so workers need only the libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

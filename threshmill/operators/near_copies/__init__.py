"""Near-duplicate detection: texts whose sets of word shingles have a high Jaccard similarity.

* `similarity` defines the metric, and `passages` finds the shingles that documents share.
* `passage_index` finds all similar pairs exactly; `linking` finds only enough to connect them.
* `minhash` finds nearly all pairs at a fraction of the cost.
* `match_index` persists that search for later batches, and `known` checks those batches exactly.
* `clusters` groups documents into connected components and updates them incrementally.
"""

"""Prepare text corpora for training language models: score, filter, deduplicate, tokenise, pack and shard.

Document operators read the `doc_id` and `text` columns; vector operators read `vec_id` and `embedding`.
Columns that an operator doesn't explicitly use are ignored, regardless of their names.
"""

from barwright.scale.workers import register_pickle_by_value

register_pickle_by_value(__name__)

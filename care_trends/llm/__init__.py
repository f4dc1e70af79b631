"""Text corpus preprocessing for language model training.

The operators read ``documents`` (``doc_id``, ``text``, ``lang``) or web ``pages`` (``page_id``,
``url``, ``html``). Spark handles partitioning, aggregation, joins and shuffles. Per-document work
runs in NumPy and Arrow inside the tasks, in batches of a few megabytes. Texts are never
truncated, so task memory is proportional to the longest text.

Unless an operator documents otherwise, null text is treated as empty, null ids are passed
through, duplicate rows are each counted and processed, extra columns are ignored regardless of
name, and empty input produces empty output.
"""

from care_trends.session import register_pickle_by_value

register_pickle_by_value(__name__)

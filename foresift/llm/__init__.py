"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this subpackage. All document operators follow the same conventions:

* They read the ``doc_id`` and ``text`` columns and ignore all others unless configured to use them.
* Null text is treated as empty. Rows with a null ``doc_id`` cannot be referenced and are dropped.
* Text is never truncated. Empty input yields empty output.
* Intermediate results are written to ``spark.checkpoint.dir``, so executor loss reruns only that executor's tasks.
"""

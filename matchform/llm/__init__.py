"""Text preparation for language model training: filtering, deduplication, decontamination, formatting and mixing.

Document operators take a DataFrame with a bigint ``doc_id`` and a string ``text``. Unless documented otherwise,
an operator returns every input row once, with its result columns added. A result column replaces an input column
of the same name; all other input columns pass through unchanged, regardless of their names or null values. Empty
input produces an empty result with the usual schema.
"""

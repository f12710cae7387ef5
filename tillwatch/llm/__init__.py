"""Text corpus preprocessing for language model training.

Operators take a DataFrame with their documented input columns, usually ``doc_id`` and ``text``.
Extra columns never cause conflicts: an operator either drops them, or passes them through and
overwrites any that share a name with an output column. Empty input produces empty output.

Nothing else in the library depends on this package.
"""

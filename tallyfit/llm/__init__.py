"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Other columns are
ignored, regardless of name, unless listed in ``carry`` to be passed through. Null text is treated
as empty, and empty input produces an empty result with the usual schema.
"""

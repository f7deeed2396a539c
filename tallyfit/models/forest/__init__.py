"""Random forests for regression (Breiman 2001).

Spark ML's random forest is not used because it has no out-of-bag error or minimum split size,
and its bootstrap samples depend on how the input is partitioned.
"""

__all__ = []

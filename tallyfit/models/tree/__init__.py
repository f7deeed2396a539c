"""A regression tree with exact splits (Breiman, Friedman, Olshen and Stone 1984)."""

from tallyfit.models.tree.surrogates import Surrogates, find_surrogates

__all__ = ["Surrogates", "find_surrogates"]

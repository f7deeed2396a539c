"""Blend group effects using weights fitted by least-squares regression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyfit.models.effects import Effects, Factor
from tallyfit.models.linear import LeastSquaresFit, LinearModel, least_squares
from tallyfit.operators.moments import compute_moments
from tallyfit.sources.store import TableStore


def regress_on_effects(df: DataFrame, label: str, effects: Effects) -> LeastSquaresFit:
    """Regress the label on an intercept and the effect columns already joined to ``df``."""
    effect_cols = [factor.effect() for factor in effects.tables]
    return least_squares(compute_moments(df, [*effect_cols, label]), label, effect_cols)


@dataclass(frozen=True)
class BlendedEffects:
    """Effect tables and the linear model that combines a row's effects into a prediction."""

    effects: Effects
    blend: LinearModel

    def score(self, df: DataFrame) -> DataFrame:
        """Add the effect columns and ``prediction``, which is null if any effect is missing."""
        return self.effects.attach(df).withColumn("prediction", self.blend.prediction())

    def save(self, store: TableStore) -> None:
        store.tables(
            {
                "effects": self.effects.to_frame,
                "blend": lambda: self.blend.to_frame(store.spark),
            }
        )

    @staticmethod
    def is_saved(store: TableStore) -> bool:
        return store.has("effects") and store.has("blend")

    @staticmethod
    def load(store: TableStore, factors: Sequence[Factor]) -> BlendedEffects:
        effects = Effects.from_frame(store.read("effects"), factors)
        return BlendedEffects(effects, LinearModel.from_frame(store.read("blend")))

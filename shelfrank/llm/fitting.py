"""Shared training utilities for the small models: bounded sampling and an optimiser."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.columns import uniform
from shelfrank.operators.joins import lookup_join, measure_size, materialize_with_size


def sample_excerpts(
    docs: DataFrame,
    text_col: str,
    max_rows: int,
    max_chars: int,
    label_col: str | None = None,
) -> pa.Table:
    """Sample up to ``max_rows`` rows of ``label`` and ``excerpt``, a substring of at most ``max_chars`` characters.

    If ``label_col`` is given, the sample is stratified with an equal quota per label and null labels are dropped. Null
    and empty texts are always dropped. The sample and its order depend only on the content, and rows are filtered
    before they are shuffled.
    """
    df = docs.select(
        (F.col(label_col).cast("string") if label_col else F.lit("")).alias("label"),
        F.col(text_col).alias("text"),
    )
    if label_col:
        label_counts_df = materialize_with_size(
            df.dropna(subset="label").groupBy("label").agg(F.count("*").alias("rivals"))
        )
        df = lookup_join(df, label_counts_df, "label", "inner", salt="text")
        quota = max_rows / max(measure_size(label_counts_df).rows, 1)
    else:
        df = df.withColumn("rivals", F.lit(df.count()))
        quota = max_rows
    start = (
        F.floor(
            uniform("text", F.lit(1))
            * F.greatest(F.length("text") - max_chars + 1, F.lit(1))
        )
        + 1
    )
    return (
        df.withColumn("turn", uniform("text") * F.col("rivals"))
        .where((F.col("turn") < quota) & (F.col("text") != ""))
        .select(
            "turn",
            "label",
            F.substring("text", start.cast("int"), max_chars).alias("excerpt"),
        )
        .distinct()
        .orderBy("turn", "label")
        .limit(max_rows)
        .drop("turn")
        .toArrow()
    )


class Adam:
    """In-place Adam optimiser (Kingma and Ba, 2015). The learning rate decays linearly to 0 over ``steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one gradient update to each parameter."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.02 * (gradient**2 - second_moment)
            param -= (
                learning_rate
                * first_moment
                / (1 - 0.9**self._taken)
                / (np.sqrt(second_moment / (1 - 0.98**self._taken)) + 1e-8)
            )

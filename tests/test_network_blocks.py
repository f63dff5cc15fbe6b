"""The order-time network learns the same however its rows are split."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from kitchenload.plans import models


def test_network_learns_the_same_in_blocks_of_any_size(spark, data_root, monkeypatch):
    def scores(block: int) -> np.ndarray:
        monkeypatch.setattr(models, "NET_BLOCK", block)
        found = models.neural_order_time(spark, f"{data_root}/sf0.001", steps=3).orderBy(F.col("set"))
        return found.select("n", "rmse", "r2").toPandas().to_numpy(float)

    assert np.allclose(scores(7), scores(100_000), rtol=1e-9)

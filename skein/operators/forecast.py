"""What temperature to expect at a date and time, learned from past readings.

Temperatures follow the time of year and the time of day.  Both are cycles, so a
linear regression on a few sines and cosines of them describes the expected
temperature of every moment by a handful of numbers, whatever the number of
readings; Spark sums up what the regression needs in one pass.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How many waves of a year and of a day the forecast is made of.
YEAR_WAVES, DAY_WAVES = 2, 1
_FEATURES = "__waves"


def _with_waves(df: DataFrame) -> DataFrame:
    """``df`` (ts) with the sines and cosines of its time of year and of day."""
    day = (F.hour("ts") * 3600 + F.minute("ts") * 60 + F.second("ts")) / 86_400
    year = (F.dayofyear("ts") - 1 + day) / 365.2425
    angles = [2 * math.pi * n * year for n in range(1, YEAR_WAVES + 1)]
    angles += [2 * math.pi * n * day for n in range(1, DAY_WAVES + 1)]
    waves = {f"__wave{i}": wave(angle) for i, (angle, wave) in enumerate((a, w) for a in angles for w in (F.sin, F.cos))}
    return VectorAssembler(inputCols=list(waves), outputCol=_FEATURES).transform(df.withColumns(waves)).drop(*waves)


def learn_temperatures(readings: DataFrame, path: str) -> None:
    """Store at ``path`` what ``readings`` (ts, temp_c) teach; without any, there is nothing to learn and it fails."""
    if readings.isEmpty():
        raise ValueError("no readings to learn from")
    regression = LinearRegression(featuresCol=_FEATURES, labelCol="temp_c", predictionCol="expected_c")
    regression.fit(_with_waves(readings)).write().save(path)


def expected_temperatures(moments: DataFrame, path: str) -> DataFrame:
    """``moments`` (ts) with ``expected_c``, from what is stored at ``path``."""
    return LinearRegressionModel.load(path).transform(_with_waves(moments)).drop(_FEATURES)

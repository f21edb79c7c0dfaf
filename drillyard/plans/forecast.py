"""Which cadets are about to stay away, learned from how earlier cadets did."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drillyard.session import save_table

#: Days that a forecast looks back and ahead.
PERIOD = 180

#: What a cadet's prospects are read from: name, and number of steps.
_SIGNS = {"quiet": 12, "served": 16, "marks_seen": 12}


def _periods(attendance: DataFrame, as_of: date) -> DataFrame:
    """Per cadet and period of 180 days with marks, period 0 ending with ``as_of``: marks, the
    signs at the end of the period, and whether the cadet stayed away in the next one."""
    ago = F.datediff(F.lit(as_of), "parade_date")
    marks = attendance.filter(ago >= 0).select("dli_number", ago.alias("ago"), F.floor(ago / PERIOD).alias("period"))
    periods = marks.groupBy("dli_number", "period").agg(F.count("*").alias("marks"), F.min("ago").alias("last"), F.max("ago").alias("first"))
    cadet = Window.partitionBy("dli_number").orderBy("period")
    since = F.max("first").over(cadet.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    end = F.col("period") * PERIOD
    signs = {
        "quiet": F.floor((F.col("last") - end) * _SIGNS["quiet"] / PERIOD),
        "served": F.floor((since - end) / 90),
        "marks_seen": F.col("marks") - 1,
    }
    left = F.coalesce(F.lag("period").over(cadet) != F.col("period") - 1, F.lit(True))
    return periods.select(
        "dli_number", "period", "marks", *[F.least(sign, F.lit(_SIGNS[name] - 1)).cast("int").alias(name) for name, sign in signs.items()], left.cast("double").alias("left")
    )


def _features() -> Column:
    """A 1 for the step that each sign has reached."""
    return array_to_vector(F.array(*[F.coalesce((F.col(name) == k).cast("double"), F.lit(0.0)) for name, steps in _SIGNS.items() for k in range(steps)])).alias("features")


def dropout_forecast(attendance: DataFrame, as_of: date) -> DataFrame:
    """Per cadet with a mark in the 180 days up to ``as_of``: the number of those marks, and
    ``risk``, the probability of no mark in the 180 days after.

    It depends on how long ago the last mark was, how long the cadet has served and how many
    marks there were. The weights of these are learned from all earlier periods, whose outcome
    was known by ``as_of``. Cadets alike in all three are counted together first, so the
    training table stays as small whatever the number of cadets. Without history the risk is a half."""
    periods = save_table(_periods(attendance, as_of), "dropout_periods")
    past = periods.filter("period > 0").groupBy(*_SIGNS, "left").agg(F.count("*").cast("double").alias("cadets"))
    # One cadet of no known sign with either outcome keeps every risk between 0 and 1.
    unknown = [F.lit(None).cast("int").alias(name) for name in _SIGNS]
    either = periods.sparkSession.range(2).select(*unknown, F.col("id").cast("double").alias("left"), F.lit(1.0).alias("cadets"))
    model = LogisticRegression(labelCol="left", weightCol="cadets", regParam=1e-4).fit(past.unionByName(either).select(_features(), "left", "cadets").coalesce(1))
    now = periods.filter("period = 0").select("dli_number", "marks", _features())
    return model.transform(now).select("dli_number", "marks", vector_to_array("probability")[1].alias("risk"))

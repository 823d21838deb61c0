"""Preprocessing stages for ``pyspark.ml`` pipelines over any table.

Each stage learns its columns from the rows it is fitted on, so that in cross-validation
nothing of the held-out rows leaks in.  All columns are features except those named in
``keep`` (ids, label, weight, fold), which pass through.  Fitted stages accept tables
that lack a learned column, which then counts as missing, or have further ones, which are
dropped.  Stages and pipelines of them are saved and loaded like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from planetsift.functions.columns import finite_or_null, null_double, parse_number


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    keep = Param(Params._dummy(), "keep", "columns that are no features", TypeConverters.toListString)

    def __init__(self, **values):
        super().__init__()
        self._setDefault(keep=[])
        self._set(**values)

    def features(self, df: DataFrame) -> list[str]:
        return [c for c in df.columns if c not in self.getOrDefault("keep")]


class _Fitted(_Stage, Model):
    columns = Param(Params._dummy(), "columns", "the learned columns", TypeConverters.toListString)

    def selected(self, df: DataFrame, values: Sequence[Column]) -> DataFrame:
        kept = [_named(c) for c in df.columns if c in self.getOrDefault("keep")]
        return df.select(*kept, *[v.alias(c) for c, v in zip(self.getOrDefault("columns"), values)])


def _named(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _number(df: DataFrame, name: str) -> Column:
    """A column as doubles, read from text where it is text; NULL if absent."""
    if name not in df.columns:
        return null_double()
    return parse_number(_named(name)) if isinstance(df.schema[name].dataType, T.StringType) else _named(name).cast("double")


class ColumnSelection(_Fitted):
    """The learned columns as doubles, next to the kept ones."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.selected(df, [_number(df, c) for c in self.getOrDefault("columns")])


class NumericSelector(_Stage, Estimator):
    """Keeps numeric columns, and text columns in which over half of the values are numbers."""

    @keyword_only
    def __init__(self, *, keep: Sequence[str] = ()):
        super().__init__(keep=list(keep))

    def _fit(self, df: DataFrame) -> ColumnSelection:
        kinds = {c: df.schema[c].dataType for c in self.features(df)}
        texts = [c for c, t in kinds.items() if isinstance(t, T.StringType)]
        counts = df.agg(F.lit(0), *[F.struct(F.count(_number(df, c)), F.count(_named(c))) for c in texts]).first()[1:] if texts else []
        numeric = {c for c, (numbers, values) in zip(texts, counts) if 2 * numbers > values}
        columns = [c for c, t in kinds.items() if isinstance(t, T.NumericType) or c in numeric]
        return ColumnSelection(keep=self.getOrDefault("keep"), columns=columns)


class EmptyColumnDropper(_Stage, Estimator):
    """Drops columns without any number."""

    @keyword_only
    def __init__(self, *, keep: Sequence[str] = ()):
        super().__init__(keep=list(keep))

    def _fit(self, df: DataFrame) -> ColumnSelection:
        features = self.features(df)
        counts = df.agg(F.lit(0), *[F.count(finite_or_null(_number(df, c))) for c in features]).first()[1:]
        return ColumnSelection(keep=self.getOrDefault("keep"), columns=[c for c, n in zip(features, counts) if n])


class FilledColumns(_Fitted, HasOutputCol):
    """The learned columns with gaps filled, and as one vector."""

    fills = Param(Params._dummy(), "fills", "value for the gaps of each column", TypeConverters.toListFloat)

    def _transform(self, df: DataFrame) -> DataFrame:
        columns, fills = self.getOrDefault("columns"), self.getOrDefault("fills")
        filled = self.selected(df, [F.coalesce(finite_or_null(_number(df, c)), F.lit(v)) for c, v in zip(columns, fills)])
        vector = array_to_vector(F.array(*[_named(c) for c in columns]).cast("array<double>"))
        return filled.withColumn(self.getOutputCol(), vector)


class MedianImputer(_Stage, HasOutputCol, Estimator):
    """Fills gaps with the column's median, 0 if it has none, and adds the columns as one
    vector.  All medians come from one pass; their rank is off by a ten-thousandth at most."""

    @keyword_only
    def __init__(self, *, keep: Sequence[str] = (), outputCol: str = "features"):
        super().__init__(keep=list(keep), outputCol=outputCol)

    def _fit(self, df: DataFrame) -> FilledColumns:
        features = self.features(df)
        medians = df.agg(F.lit(0), *[F.percentile_approx(finite_or_null(_number(df, c)), 0.5, 10_000) for c in features]).first()[1:]
        return FilledColumns(
            keep=self.getOrDefault("keep"), columns=features, fills=[m or 0.0 for m in medians], outputCol=self.getOutputCol()
        )

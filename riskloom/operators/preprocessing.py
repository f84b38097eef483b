"""Fitted preprocessing stages as `pyspark.ml` Estimators and Models.

MLlib's stock imputer and scalers compute different numbers (approximate medians, sample
deviation, no centring), so these stages learn their statistics with exact SQL aggregates
and keep them in Params. Every stage saves and loads with the standard ML persistence, on
its own or inside a `Pipeline`.

Statistics are per column, so what reaches the driver is a handful of numbers per column
(or, for one-hot encoding, the learned vocabulary).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.quantiles import exact_quantiles
from riskloom.functions.scalars import nan_to_null, signed_log
from riskloom.operators.profiling import long_values


class _HasColumns(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns the stage works on", TypeConverters.toListString)

    def getInputCols(self) -> list[str]:
        return self.getOrDefault(self.inputCols)


class _Persist(DefaultParamsReadable, DefaultParamsWritable):
    pass


def _num(c: str):
    return nan_to_null(F.col(c).cast("double"))


def _learned(name: str, doc: str, conv=TypeConverters.toListFloat) -> Param:
    return Param(Params._dummy(), name, doc, conv)


# --------------------------------------------------------------------------- imputers


class MedianImputerModel(Model, _HasColumns, _Persist):
    medians = _learned("medians", "learned median per kept column")
    keptCols = _learned("keptCols", "columns that had a value at fit time", TypeConverters.toListString)

    def _transform(self, df: DataFrame) -> DataFrame:
        kept = self.getOrDefault(self.keptCols)
        meds = dict(zip(kept, self.getOrDefault(self.medians)))
        dropped = [c for c in self.getInputCols() if c not in meds and c in df.columns]
        out = df.withColumns({c: F.coalesce(_num(c), F.lit(m)) for c, m in meds.items() if c in df.columns})
        return out.drop(*dropped)


class MedianImputer(Estimator, _HasColumns, _Persist):
    """Fills missing numbers with the exact (interpolated) median of the fitted table.

    Output columns are doubles. A column with no value at fit time is dropped on transform.
    """

    @keyword_only
    def __init__(self, inputCols: Sequence[str] | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=list(inputCols))

    def _fit(self, df: DataFrame) -> MedianImputerModel:
        cols = self.getInputCols()
        q = exact_quantiles(long_values(df, cols), "value", {"median": 0.5}, by=["column"])
        found = {r["column"]: r["median"] for r in q.collect()}
        kept = [c for c in cols if c in found]
        model = MedianImputerModel()
        model._set(inputCols=cols, keptCols=kept, medians=[float(found[c]) for c in kept])
        return model


def _mode_of(df: DataFrame, c: str):
    counts = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.col("_n").desc(), F.col(c).asc()).first()
    return None if top is None else top[c]


class ModeImputerModel(Model, _HasColumns, _Persist):
    modes = _learned("modes", "learned most frequent value per column, as text", TypeConverters.toListString)

    def _transform(self, df: DataFrame) -> DataFrame:
        fills = {}
        for c, m in zip(self.getInputCols(), self.getOrDefault(self.modes)):
            if c in df.columns:
                fills[c] = F.coalesce(F.col(c), F.lit(m).cast(df.schema[c].dataType))
        return df.withColumns(fills)


class ModeImputer(Estimator, _HasColumns, _Persist):
    """Fills missing categories with the most frequent value; the smallest wins a tie.

    A column without any value has nothing to fill with and stays as it is.
    """

    @keyword_only
    def __init__(self, inputCols: Sequence[str] | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=list(inputCols))

    def _fit(self, df: DataFrame) -> ModeImputerModel:
        cols = self.getInputCols()
        modes = {c: _mode_of(df, c) for c in cols}
        kept = [c for c in cols if modes[c] is not None]
        model = ModeImputerModel()
        model._set(inputCols=kept, modes=[str(modes[c]) for c in kept])
        return model


# --------------------------------------------------------------------------- scalers


class _ScalerModel(Model, _HasColumns, _Persist):
    centers = _learned("centers", "value subtracted from each column")
    scales = _learned("scales", "divisor of each column (a zero spread is stored as 1)")

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, mu, s in zip(self.getInputCols(), self.getOrDefault(self.centers), self.getOrDefault(self.scales)):
            if c in df.columns:
                out[c] = (_num(c) - F.lit(mu)) / F.lit(s)
        return df.withColumns(out)


class StandardScalerModel(_ScalerModel):
    pass


class MinMaxScalerModel(_ScalerModel):
    pass


class RobustScalerModel(_ScalerModel):
    pass


def _present(stage: _HasColumns, df: DataFrame) -> list[str]:
    """The stage's columns that are still there: an imputer drops those without any value."""
    return [c for c in stage.getInputCols() if c in df.columns]


def _spread(x) -> float:
    return 1.0 if x is None or x == 0 else float(x)


class StandardScaler(Estimator, _HasColumns, _Persist):
    """(x - mean) / population deviation, learned over non-null values; zero deviation reads as 1."""

    @keyword_only
    def __init__(self, inputCols: Sequence[str] | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=list(inputCols))

    def _fit(self, df: DataFrame) -> StandardScalerModel:
        cols = _present(self, df)
        row = df.agg(*[F.avg(_num(c)).alias(f"m{i}") for i, c in enumerate(cols)],
                     *[F.stddev_pop(_num(c)).alias(f"s{i}") for i, c in enumerate(cols)]).first()
        model = StandardScalerModel()
        model._set(
            inputCols=cols,
            centers=[float(row[f"m{i}"] or 0.0) for i in range(len(cols))],
            scales=[_spread(row[f"s{i}"]) for i in range(len(cols))],
        )
        return model


class MinMaxScaler(Estimator, _HasColumns, _Persist):
    """(x - min) / (max - min) learned over non-null values; not clipped on new data."""

    @keyword_only
    def __init__(self, inputCols: Sequence[str] | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=list(inputCols))

    def _fit(self, df: DataFrame) -> MinMaxScalerModel:
        cols = _present(self, df)
        row = df.agg(*[F.min(_num(c)).alias(f"lo{i}") for i, c in enumerate(cols)],
                     *[F.max(_num(c)).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
        lo = [float(row[f"lo{i}"] or 0.0) for i in range(len(cols))]
        hi = [float(row[f"hi{i}"] or 0.0) for i in range(len(cols))]
        model = MinMaxScalerModel()
        model._set(inputCols=cols, centers=lo, scales=[_spread(h - l) for l, h in zip(lo, hi)])
        return model


class RobustScaler(Estimator, _HasColumns, _Persist):
    """(x - median) / (q3 - q1) with exact interpolated quartiles; a zero IQR reads as 1."""

    @keyword_only
    def __init__(self, inputCols: Sequence[str] | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=list(inputCols))

    def _fit(self, df: DataFrame) -> RobustScalerModel:
        cols = _present(self, df)
        q = exact_quantiles(long_values(df, cols), "value", {"q1": 0.25, "q2": 0.5, "q3": 0.75}, by=["column"])
        found = {r["column"]: r for r in q.collect()}
        centers, scales = [], []
        for c in cols:
            r = found.get(c)
            centers.append(float(r["q2"]) if r else 0.0)
            scales.append(_spread(r["q3"] - r["q1"]) if r else 1.0)
        model = RobustScalerModel()
        model._set(inputCols=cols, centers=centers, scales=scales)
        return model


# --------------------------------------------------------------------------- encoders


def _free_name(name: str, taken: set[str]) -> str:
    """The name, numbered if another column has it already; Spark tells no upper from lower case."""
    free, number = name, 2
    while free.lower() in taken:
        free, number = f"{name}_{number}", number + 1
    taken.add(free.lower())
    return free


class OneHotModel(Model, _HasColumns, _Persist):
    vocabulary = Param(Params._dummy(), "vocabulary", "sorted categories per column, as text", TypeConverters.identity)
    outputType = Param(Params._dummy(), "outputType", "type of the indicator columns", TypeConverters.toString)
    dropInputs = Param(Params._dummy(), "dropInputs", "drop the encoded columns", TypeConverters.toBoolean)

    def indicator_names(self) -> list[str]:
        names = []
        for c, cats in zip(self.getInputCols(), self.getOrDefault(self.vocabulary)):
            names += [name for _, name in cats]
        return names

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        typ = self.getOrDefault(self.outputType)
        for c, cats in zip(self.getInputCols(), self.getOrDefault(self.vocabulary)):
            text = F.col(c).cast("string")
            for value, name in cats:
                out[name] = F.coalesce((text == F.lit(value)).cast(typ), F.lit(0).cast(typ))
        res = df.withColumns(out)
        return res.drop(*self.getInputCols()) if self.getOrDefault(self.dropInputs) else res


class OneHotEncoder(Estimator, _HasColumns, _Persist):
    """One 0/1 column per category seen at fit time, sorted, none dropped; unseen or null gives zeros.

    Text categories name their own column (`ChannelId_1`); numeric ones are prefixed with the
    column name (`PricingStrategy_4`). A name that another column has already, in whatever case, is
    numbered: `A` and `a` give `A` and `a_2`. The vocabulary reaches the Spark driver, as one output
    column per category must; for an identifier, `pyspark.ml.feature.StringIndexer` with a sparse
    `OneHotEncoder` is the tool.
    """

    outputType = Param(Params._dummy(), "outputType", "type of the indicator columns", TypeConverters.toString)
    dropInputs = Param(Params._dummy(), "dropInputs", "drop the encoded columns", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCols: Sequence[str] | None = None, outputType: str = "int", dropInputs: bool = False):
        super().__init__()
        self._setDefault(outputType="int", dropInputs=False)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, df: DataFrame) -> OneHotModel:
        vocab = []
        taken = {c.lower() for c in df.columns}
        for c in self.getInputCols():
            values = sorted(r[0] for r in df.where(F.col(c).isNotNull()).select(c).distinct().collect())
            if isinstance(df.schema[c].dataType, T.StringType):
                vocab.append([(v, _free_name(v, taken)) for v in values])
            else:
                vocab.append([(str(v), _free_name(f"{c}_{v}", taken)) for v in values])
        model = OneHotModel()
        model._set(
            inputCols=self.getInputCols(),
            vocabulary=vocab,
            outputType=self.getOrDefault(self.outputType),
            dropInputs=self.getOrDefault(self.dropInputs),
        )
        return model


# --------------------------------------------------------------------------- plain transformers


class DropConstantColumnsModel(Model, _Persist):
    constantCols = _learned("constantCols", "columns learned to be constant", TypeConverters.toListString)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.drop(*[c for c in self.getOrDefault(self.constantCols) if c in df.columns])


class DropConstantColumns(Estimator, _Persist):
    """Learns the columns with at most one distinct non-null value (all-null counts) and drops them.

    Equal extremes decide it. Those of text columns are first taken over hashes, which is much cheaper; only text
    columns with a single hash are compared by value. Columns in `protectedCols` are never
    dropped, so a later aggregation keeps its inputs on a table without, say, any fraud.
    """

    protectedCols = Param(Params._dummy(), "protectedCols", "columns never dropped", TypeConverters.toListString)

    @keyword_only
    def __init__(self, protectedCols: Sequence[str] | None = None):
        super().__init__()
        self._setDefault(protectedCols=[])
        if protectedCols is not None:
            self._set(protectedCols=list(protectedCols))

    def _fit(self, df: DataFrame) -> DropConstantColumnsModel:
        protected = set(self.getOrDefault(self.protectedCols))
        cands = [f for f in df.schema.fields if f.name not in protected]

        def val(f):
            c = F.col(f.name)
            return nan_to_null(c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c

        def hashed(f):
            return F.when(F.col(f.name).isNotNull(), F.xxhash64(f.name)) if f.dataType == T.StringType() else val(f)

        def single(fields, value):
            if not fields:
                return []
            row = df.agg(*[F.min(value(f)).eqNullSafe(F.max(value(f))).alias(f"c{i}") for i, f in enumerate(fields)]).first()
            return [f for i, f in enumerate(fields) if row[i]]

        alike = single(cands, hashed)
        texts = [f for f in alike if isinstance(f.dataType, T.StringType)]
        same = {f.name for f in single(texts, val)}
        constant = [f.name for f in alike if f not in texts or f.name in same]
        model = DropConstantColumnsModel()
        model._set(constantCols=constant)
        return model


class SignedLog(Transformer, _HasColumns, _Persist):
    """Replaces each listed column by sign(x) * ln(1 + |x|); absent columns are skipped."""

    @keyword_only
    def __init__(self, inputCols: Sequence[str] | None = None):
        super().__init__()
        self._setDefault(inputCols=[])
        if inputCols is not None:
            self._set(inputCols=list(inputCols))

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: signed_log(c) for c in self.getInputCols() if c in df.columns})


class ColumnSelector(Transformer, _Persist):
    """Keeps the named columns, in that order, cast to the given type when one is set."""

    columns = Param(Params._dummy(), "columns", "columns to keep, in order", TypeConverters.toListString)
    castTo = Param(Params._dummy(), "castTo", "cast of the non-passenger columns", TypeConverters.toString)
    passengers = Param(Params._dummy(), "passengers", "columns kept as they are", TypeConverters.toListString)

    @keyword_only
    def __init__(self, columns: Sequence[str] | None = None, castTo: str = "", passengers: Sequence[str] | None = None):
        super().__init__()
        self._setDefault(columns=[], castTo="", passengers=[])
        self._set(**{k: (list(v) if isinstance(v, (list, tuple)) else v) for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, df: DataFrame) -> DataFrame:
        cast = self.getOrDefault(self.castTo)
        keep = [F.col(p) for p in self.getOrDefault(self.passengers) if p in df.columns]
        cols = [c for c in self.getOrDefault(self.columns) if c in df.columns]
        # Quoted, since a column named by a category can hold a dot.
        found = {c: F.col(f"`{c.replace('`', '``')}`") for c in cols}
        return df.select(*keep, *[(x.cast(cast) if cast else x).alias(c) for c, x in found.items()])


SCALERS = {"standard": StandardScaler, "minmax": MinMaxScaler}


def fit_preprocessing(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], scaling: str = "standard", passengers: Sequence[str] = ()):
    """Numbers: median imputation, then standard or min-max scaling fitted on the imputed values.
    Categories: mode imputation, then one-hot indicators. Output: passengers, numbers, then
    indicators, as doubles; every other column is dropped. Returns a fitted `PipelineModel`."""
    from pyspark.ml import Pipeline, PipelineModel

    if scaling not in SCALERS:
        raise ValueError(f"unknown scaling {scaling!r}; expected one of {sorted(SCALERS)}")
    numeric, categorical = list(numeric), list(categorical)
    fitted = Pipeline(
        stages=[
            MedianImputer(inputCols=numeric),
            SCALERS[scaling](inputCols=numeric),
            ModeImputer(inputCols=categorical),
            OneHotEncoder(inputCols=categorical, outputType="double", dropInputs=True),
        ]
    ).fit(df)
    names = fitted.stages[-1].indicator_names()
    select = ColumnSelector(columns=numeric + names, castTo="double", passengers=list(passengers))
    return PipelineModel(stages=[*fitted.stages, select])

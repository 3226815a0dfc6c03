"""A pipeline stage that codes every element of an ``array<string>`` column.

``StringIndexer`` takes scalar columns only and ``CountVectorizer`` loses
positions, so neither codes a frame. :class:`SequenceIndexer` learns one
vocabulary shared by all positions: tokens ranked by falling count (ties by
token), the 0-based rank being the code. Fitting is one distributed count
(explode + partial aggregation); only the vocabulary, one row per distinct
token, reaches the driver. :class:`SequenceIndexerModel` codes arrays into a
dense vector with a Spark SQL ``transform`` over a literal map, so scoring
runs on the JVM without a Python worker.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasHandleInvalid, HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MODES = ("error", "skip")


class _SequenceIndexerParams(HasInputCol, HasOutputCol, HasHandleInvalid):
    def __init__(self, *args):
        super().__init__(*args)
        self._setDefault(handleInvalid="error")

    def check_schema(self, schema: T.StructType) -> None:
        """The input must be an array of strings and the output must not exist yet."""
        name = self.getInputCol()
        if name not in schema.names:
            raise ValueError(f"input column {name!r} is missing")
        dtype = schema[name].dataType
        if not (isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StringType)):
            raise TypeError(f"input column {name!r} must be array<string>, not {dtype.simpleString()}")
        if self.getOutputCol() in schema.names:
            raise ValueError(f"output column {self.getOutputCol()!r} already exists")
        if self.getHandleInvalid() not in MODES:
            raise ValueError(f"handleInvalid must be one of {MODES}, got {self.getHandleInvalid()!r}")


def token_counts(df: DataFrame, col: str) -> DataFrame:
    """``(token, n)``: how often each element occurs over all arrays of ``col``."""
    return df.select(F.explode(col).alias("token")).groupBy("token").count().withColumnRenamed("count", "n")


def rank_tokens(counts: DataFrame) -> DataFrame:
    """``(token, n, code)``: 0-based rank by count descending, ties by token ascending.

    The window has no partition key, so it runs in one task; its input is the
    aggregated vocabulary, one row per distinct token.
    """
    w = Window.orderBy(F.desc("n"), F.asc("token"))
    return counts.select("token", "n", (F.row_number().over(w) - 1).cast("int").alias("code"))


class SequenceIndexer(Estimator, _SequenceIndexerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the vocabulary of an array<string> column; see the module docstring."""

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None, handleInvalid: str = "error"):
        super().__init__()
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, *, inputCol: str | None = None, outputCol: str | None = None, handleInvalid: str = "error"):
        return self._set(**self._input_kwargs)

    def setInputCol(self, value: str) -> "SequenceIndexer":
        return self._set(inputCol=value)

    def setOutputCol(self, value: str) -> "SequenceIndexer":
        return self._set(outputCol=value)

    def setHandleInvalid(self, value: str) -> "SequenceIndexer":
        return self._set(handleInvalid=value)

    def vocabulary_table(self, dataset: DataFrame) -> DataFrame:
        """The fitted vocabulary as a DataFrame ``(token, n, code)``, without collecting it."""
        self.check_schema(dataset.schema)
        counts = token_counts(dataset, self.getInputCol()).filter(F.col("token").isNotNull())
        return rank_tokens(counts)

    def _fit(self, dataset: DataFrame) -> "SequenceIndexerModel":
        return self.fitted(self.vocabulary_table(dataset))

    def fitted(self, vocabulary: DataFrame) -> "SequenceIndexerModel":
        """The fitted stage that keeps a ``(token, n, code)`` vocabulary; only that table reaches the driver."""
        rows = vocabulary.orderBy("code").select("token", "n").collect()
        if not rows:
            raise ValueError("cannot fit a sequence indexer: no training frames")
        return self._copyValues(SequenceIndexerModel(labels=[r["token"] for r in rows], counts=[r["n"] for r in rows]))


class SequenceIndexerModel(Model, _SequenceIndexerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Codes each element by its position in ``labels``, the first if it repeats."""

    labels = Param(Params._dummy(), "labels", "vocabulary; a token's code is its position", TypeConverters.toListString)

    counts = Param(Params._dummy(), "counts", "how often each token occurred in the training data", TypeConverters.toList)

    @keyword_only
    def __init__(
        self,
        *,
        labels: list[str] | None = None,
        counts: list[int] | None = None,
        inputCol: str | None = None,
        outputCol: str | None = None,
        handleInvalid: str = "error",
    ):
        super().__init__()
        self._set(**self._input_kwargs)

    def setInputCol(self, value: str) -> "SequenceIndexerModel":
        return self._set(inputCol=value)

    def setOutputCol(self, value: str) -> "SequenceIndexerModel":
        return self._set(outputCol=value)

    def setHandleInvalid(self, value: str) -> "SequenceIndexerModel":
        return self._set(handleInvalid=value)

    def getLabels(self) -> list[str]:
        return self.getOrDefault(self.labels)

    def vocabulary_table(self, spark: SparkSession) -> DataFrame:
        """The vocabulary that the stage was fitted with: ``(token, n, code)``."""
        rows = [(token, int(n), code) for code, (token, n) in enumerate(zip(self.getLabels(), self.getOrDefault(self.counts)))]
        return spark.createDataFrame(rows, "token string, n long, code int")

    def _code_map(self) -> Column:
        first: dict[str, int] = {}
        for i, token in enumerate(self.getLabels()):
            first.setdefault(token, i)
        tokens = list(first)
        return F.map_from_arrays(
            F.array(*[F.lit(t) for t in tokens]).cast("array<string>"),
            F.array(*[F.lit(float(first[t])) for t in tokens]).cast("array<double>"),
        )

    def codes(self, col: Column) -> Column:
        """``array<double>`` of codes; in 'error' mode an invalid row raises."""
        code_map = self._code_map()
        if self.getHandleInvalid() == "skip":
            return F.transform(col, lambda t: F.try_element_at(code_map, t))
        unseen = F.raise_error(F.lit("sequence indexer: a token is null or not in the vocabulary"))
        coded = F.transform(col, lambda t: F.coalesce(F.try_element_at(code_map, t), unseen))
        empty = F.raise_error(F.lit("sequence indexer: the input array is null or empty"))
        return F.when(col.isNull() | (F.size(col) == 0), empty).otherwise(coded)

    def valid_rows(self, col: Column) -> Column:
        code_map = self._code_map()
        return (
            col.isNotNull()
            & (F.size(col) > 0)
            & F.forall(col, lambda t: t.isNotNull() & F.map_contains_key(code_map, t))
        )

    def metadata(self) -> dict:
        return {"ml_attr": {"type": "nominal", "name": self.getOutputCol(), "vals": self.getLabels()}}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        inp = self.getInputCol()
        if inp not in dataset.columns:
            return dataset
        self.check_schema(dataset.schema)
        col = F.col(inp)
        if self.getHandleInvalid() == "skip":
            dataset = dataset.filter(self.valid_rows(col))
        vector = array_to_vector(self.codes(col)).alias(self.getOutputCol(), metadata=self.metadata())
        return dataset.select("*", vector)

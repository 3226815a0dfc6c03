"""Stages and pipeline that learn exon/intron labels from coded frames.

Stages are fitted in order on training frames: the sequence indexer
(features -> indexed_features), a frequency-ordered label coder
(label -> indexed_label), multinomial Naive Bayes and a depth-limited decision
tree. Both classifiers read codes as numbers: Naive Bayes as counts per
position, the tree as thresholds.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from exonframe.ml import trees
from exonframe.ml.indexer import SequenceIndexer, SequenceIndexerModel, rank_tokens
from exonframe.functions.strings import count_chars
from exonframe.operators import frames as FR

FEATURES = "features"
INDEXED = "indexed_features"
LABEL = "label"
INDEXED_LABEL = "indexed_label"


def sequence_indexer(handle_invalid: str = "error") -> SequenceIndexer:
    return SequenceIndexer(inputCol=FEATURES, outputCol=INDEXED, handleInvalid=handle_invalid)


def label_indexer() -> StringIndexer:
    """Commonest label first; equal counts ordered by label."""
    return StringIndexer(inputCol=LABEL, outputCol=INDEXED_LABEL, stringOrderType="frequencyDesc", handleInvalid="error")


def naive_bayes() -> NaiveBayes:
    return NaiveBayes(
        featuresCol=INDEXED,
        labelCol=INDEXED_LABEL,
        predictionCol="nb_prediction",
        rawPredictionCol="nb_raw",
        probabilityCol="nb_probability",
        modelType="multinomial",
        smoothing=1.0,
    )


def decision_tree(max_depth: int = 10, seed: int = 42) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        featuresCol=INDEXED,
        labelCol=INDEXED_LABEL,
        predictionCol="dt_prediction",
        rawPredictionCol="dt_raw",
        probabilityCol="dt_probability",
        maxDepth=max_depth,
        impurity="gini",
        maxBins=32,
        seed=seed,
    )


def indexer_from_genes(train_genes: DataFrame, r: int, handle_invalid: str = "error") -> SequenceIndexerModel:
    """The sequence indexer the training frames of ``train_genes`` would fit, counted without building them.

    Token counts come from :func:`frames.frame_token_counts`, which equal the
    counts over all frames; ranks follow :func:`indexer.rank_tokens`. Only the
    vocabulary, one row per distinct symbol, reaches the driver.
    """
    stage = sequence_indexer(handle_invalid)
    stage.check_schema(FR.frames(train_genes.withColumn("mask", F.lit(None).cast("string")), r).schema)
    return stage.fitted(rank_tokens(FR.frame_token_counts(train_genes, r)))


def label_table(masked_genes: DataFrame) -> DataFrame:
    """``(label, n, code)`` over all frames of ``masked_genes``, from per-gene mask counts.

    A gene has one frame per base, labelled by its mask, so label counts are
    sums of mask lengths and '+' counts; no frame is built. Codes follow the
    label coder: commonest first, equal counts ordered by label.
    """
    totals = masked_genes.select(F.length("mask").alias("all"), count_chars("mask", "+").alias("plus")).agg(
        F.sum("plus").alias("p"), F.sum(F.col("all") - F.col("plus")).alias("m")
    )
    counts = totals.select(
        F.inline(F.array(F.struct(F.lit("+").alias("label"), F.col("p").alias("n")), F.struct(F.lit("-").alias("label"), F.col("m").alias("n"))))
    ).filter(F.col("n") > 0)
    w = Window.orderBy(F.desc("n"), F.asc("label"))
    return counts.select("label", F.col("n").cast("long").alias("n"), (F.row_number().over(w) - 1).cast("double").alias("code"))


def label_coder_from_genes(masked_genes: DataFrame) -> StringIndexerModel:
    """The label coder the training frames of ``masked_genes`` would fit, from :func:`label_table`."""
    rows = label_table(masked_genes).orderBy("code").select("label").collect()
    if not rows:
        raise ValueError("no training frames: the training split is empty")
    return StringIndexerModel.from_labels(
        [row["label"] for row in rows], inputCol=LABEL, outputCol=INDEXED_LABEL, handleInvalid="error"
    )


def fit(
    chunks: DataFrame, r: int, indexer: SequenceIndexerModel, label_coder: StringIndexerModel, max_depth: int = 10, seed: int = 42
) -> PipelineModel:
    """The four stages for the frames in ``chunks`` (see :func:`frames.frame_chunks`), whose coders are fitted already.

    Both classifiers learn from counts of codes and labels, so no frame is kept. The chunks are persisted, memory
    spilling to disk, since the tree takes a pass for each of its levels. A lost cached block is rebuilt from lineage.
    """
    size, symbols, labels = 2 * r + 1, indexer.getLabels(), label_coder.labels
    cached = chunks.select("window", "labels").persist()
    try:
        counts = trees.code_counts(cached, size, symbols, labels, {}, [1])
        nb = naive_bayes_from_counts(chunks.sparkSession, counts[0])
        tree = trees.grow(cached, size, symbols, labels, decision_tree(max_depth, seed), counts)
    finally:
        cached.unpersist()
    return PipelineModel(stages=[indexer, label_coder, nb, tree])


def naive_bayes_from_counts(spark: SparkSession, counts: np.ndarray) -> NaiveBayesModel:
    """Naive Bayes fitted on frames of which only the counts by label, position and code are known.

    It learns from the number of frames of a label and from the sum of their codes at each position. A frame that
    holds these sums, and empty ones with the weight of the others, teach it the same.
    """
    sums, n_frames = counts @ np.arange(counts.shape[2]), counts[:, 0].sum(axis=1)
    rows = [
        (float(label), Vectors.dense(codes), float(weight))
        for label, n in enumerate(n_frames) for codes, weight in ((sums[label], 1), (0 * sums[label], n - 1)) if n > 0 and weight > 0
    ]
    summary = spark.createDataFrame(rows, StructType([
        StructField(INDEXED_LABEL, DoubleType()), StructField(INDEXED, VectorUDT()), StructField("weight", DoubleType())
    ]))
    model = naive_bayes().setWeightCol("weight").fit(summary)
    model.clear(model.weightCol)
    return model


def stages(model: PipelineModel) -> tuple[SequenceIndexerModel, StringIndexerModel, NaiveBayesModel, object]:
    s = model.stages
    return s[0], s[1], s[2], s[3]


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(path: str, session: SparkSession | None = None) -> PipelineModel:
    """Load saved stages into ``session``; the Python-only indexer stage round-trips with the others."""
    reader = PipelineModel.read()
    return (reader.session(session) if session else reader).load(path)

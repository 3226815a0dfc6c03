"""Jobs that code frames, fit the classifiers, score test frames and evaluate them.

All metrics of one scoring run come from one aggregation over the scored
frames (``count_if`` ratios), not one action per metric.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exonframe.functions.strings import count_chars, hash_unit
from exonframe.ml import models as M
from exonframe.ml.indexer import SequenceIndexer, SequenceIndexerModel
from exonframe.operators import frames as FR
from exonframe.operators import labels as LB
from exonframe.operators import sampling
from exonframe.plans import framing, labelling, loading
from exonframe.session import work_dir
from exonframe.sources import tables

MODELS = (("naive_bayes", "nb_prediction"), ("decision_tree", "dt_prediction"))

_FITTED: dict[tuple, object] = {}


def _fitted_key(spark: SparkSession, data_dir: str, *params) -> tuple:
    """Fitted stages are kept for as long as the files they were fitted on stay the same."""
    files = tables.version(spark, data_dir, "gene_lines", "exon_lines")
    return (spark.sparkContext.applicationId, data_dir, files) + params


def fit_indexer(spark: SparkSession, data_dir: str, handle_invalid: str = "error") -> SequenceIndexerModel:
    key = _fitted_key(spark, data_dir, "indexer", handle_invalid)
    if key not in _FITTED:
        _FITTED[key] = M.indexer_from_genes(framing.train_genes(spark, data_dir), framing.RADIUS, handle_invalid)
    return _FITTED[key]


def fit_sequence_indexer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary ``(token, n, code)`` that the fitted indexer keeps.

    Fitting checks the type of the frames' column and counts symbols per chunk of each training gene, with the number of
    frames that hold them as weights, which equals counting over every frame. No training frames is an error.
    """
    return fit_indexer(spark, data_dir).vocabulary_table(spark)


def _indexed(coded: DataFrame) -> DataFrame:
    return coded.select(
        "record_key", "pos", "gene_id", "label",
        vector_to_array(F.col(M.INDEXED)).alias("indexed_features", metadata=coded.schema[M.INDEXED].metadata),
    )


def index_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    model = fit_indexer(spark, data_dir)
    return _indexed(model.transform(framing.test_frames(spark, data_dir)))


def index_frames_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    model = fit_indexer(spark, data_dir).copy().setHandleInvalid("skip")
    return _indexed(model.transform(framing.test_frames(spark, data_dir)))


def given_vocabulary(spark: SparkSession, data_dir: str, vocab_name: str) -> list[str]:
    """Labels of one named vocabulary (a fixed, small table of symbol lists)."""
    rows = tables.vocabularies(spark, data_dir).filter(F.col("vocab_name") == vocab_name).select("labels").collect()
    if not rows:
        raise ValueError(f"unknown vocabulary {vocab_name!r}")
    return list(rows[0]["labels"])


def index_frames_given_vocabulary(
    spark: SparkSession, data_dir: str, vocab_name: str = "fixed", mode: str = "error"
) -> DataFrame:
    labels = given_vocabulary(spark, data_dir, vocab_name)
    model = SequenceIndexerModel(labels=labels, inputCol=M.FEATURES, outputCol=M.INDEXED, handleInvalid=mode)
    return _indexed(model.transform(framing.gene_frames(spark, data_dir)))


# Fixed symbol codes (A C G T N F X -> 0..6, anything else -1) and fixed label codes.
FIXED_SYMBOLS = ["A", "C", "G", "T", "N", "F", "X"]
FIXED_LABELS = {"-": 0.0, "+": 1.0}


def fixed_codes(features: Column) -> Column:
    code_map = F.create_map(*[x for i, s in enumerate(FIXED_SYMBOLS) for x in (F.lit(s), F.lit(float(i)))])
    return F.transform(features, lambda t: F.coalesce(F.try_element_at(code_map, t), F.lit(-1.0)))


def fixed_label_code(label: Column) -> Column:
    out = F.raise_error(F.concat(F.lit("no fixed code for label "), F.coalesce(label, F.lit("null"))))
    for symbol, code in FIXED_LABELS.items():
        out = F.when(label == symbol, F.lit(code)).otherwise(out)
    return out.cast("double")


def index_frames_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    f = framing.gene_frames(spark, data_dir, code=fixed_codes)
    return f.select(
        "record_key", "pos", "gene_id", F.col("features").alias("fixed_codes"),
        fixed_label_code(F.col("label")).alias("label_code"),
    )


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label codes by training frequency, from per-gene label counts (no frames exploded)."""
    return M.label_table(sampling.train_genes(labelling.valid_masked(spark, data_dir)))


def indexer_params_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the unfitted stage, load it in a new session, refit it and return its vocabulary."""
    path = work_dir(spark, "indexer-params")
    stage = M.sequence_indexer()
    stage.write().overwrite().save(path)
    other = spark.newSession()
    loaded = SequenceIndexer.read().session(other).load(path)
    for p in ("inputCol", "outputCol", "handleInvalid"):
        if loaded.getOrDefault(p) != stage.getOrDefault(p):
            raise AssertionError(f"parameter {p} changed in the round trip")
    vocab = loaded.fit(framing.train_frames(other, data_dir)).getLabels()
    rows = [(t, i) for i, t in enumerate(vocab)]
    return other.createDataFrame(rows, "token string, code int")


def indexer_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted stage, load it in a new session and code test frames with it."""
    path = work_dir(spark, "indexer-model")
    fit_indexer(spark, data_dir).write().overwrite().save(path)
    other = spark.newSession()
    loaded = SequenceIndexerModel.read().session(other).load(path)
    return _indexed(loaded.transform(framing.test_frames(other, data_dir)))


def skipped_test_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test gene: frames, frames skipping mode drops and the unseen tokens behind them.

    A frame is dropped exactly when it holds a token outside the vocabulary;
    distinct unseen-token sets are collected per gene (few distinct sets, even
    for long genes) and flattened.
    """
    model = fit_indexer(spark, data_dir)
    vocab = F.array(*[F.lit(t) for t in model.getLabels()]).cast("array<string>")
    f = framing.test_frames(spark, data_dir)
    per_frame = f.select(
        "record_key", "gene_id",
        F.array_distinct(F.filter("features", lambda t: ~F.array_contains(vocab, t))).alias("unseen"),
    )
    return per_frame.groupBy("record_key", "gene_id").agg(
        F.count("*").alias("n_frames"),
        F.count_if(F.size("unseen") > 0).alias("n_skipped"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("unseen")))).alias("unseen_tokens"),
    )


def majority_baseline_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of always predicting the commonest training label (ties to the smaller label)."""
    masked = sampling.split_genes(labelling.valid_masked(spark, data_dir))
    per_gene = masked.select(
        "split", F.length("mask").alias("all"), count_chars("mask", "+").alias("plus")
    )
    t = per_gene.agg(
        F.sum(F.when(F.col("split") == "train", F.col("plus"))).alias("tr_plus"),
        F.sum(F.when(F.col("split") == "train", F.col("all") - F.col("plus"))).alias("tr_minus"),
        F.sum(F.when(F.col("split") == "test", F.col("all"))).alias("te_all"),
        F.sum(F.when(F.col("split") == "test", F.col("plus"))).alias("te_plus"),
    )
    tr_plus = F.coalesce(F.col("tr_plus"), F.lit(0))
    tr_minus = F.coalesce(F.col("tr_minus"), F.lit(0))
    no_train = F.raise_error(F.lit("no training frames: the training split is empty"))
    majority = F.when(tr_plus + tr_minus == 0, no_train).when(tr_plus >= tr_minus, F.lit("+")).otherwise(F.lit("-"))
    te_all = F.coalesce(F.col("te_all"), F.lit(0)).cast("long")
    te_plus = F.coalesce(F.col("te_plus"), F.lit(0)).cast("long")
    named = t.select(majority.cast("string").alias("majority_label"), te_all.alias("n_frames"), te_plus.alias("n_exon_frames"))
    is_plus = F.col("majority_label") == "+"
    wrong = F.when(is_plus, F.col("n_frames") - F.col("n_exon_frames")).otherwise(F.col("n_exon_frames"))
    exon_wrong = F.when(is_plus, F.lit(0)).otherwise(F.col("n_exon_frames"))
    return named.select(
        "majority_label", "n_frames", wrong.cast("long").alias("n_wrong"),
        F.try_divide(wrong, F.col("n_frames")).alias("error"),
        "n_exon_frames",
        F.try_divide(exon_wrong, F.col("n_exon_frames")).alias("exon_error"),
    )


def fit_models(spark: SparkSession, data_dir: str, max_depth: int = 10, seed: int = 42, r: int = framing.RADIUS):
    """The four stages fitted on the training frames, memoised per application, data and settings."""
    key = _fitted_key(spark, data_dir, "pipeline", max_depth, seed, r)
    if key not in _FITTED:
        _FITTED[key] = _loaded_once(sampling.train_genes(labelling.valid_masked(spark, data_dir)), r, max_depth, seed)
    return _FITTED[key]


def fit_on(
    masked: DataFrame, r: int = framing.RADIUS, max_depth: int = 10, seed: int = 42, handle_invalid: str = "error"
) -> PipelineModel:
    """The four stages fitted on all frames of labelled genes. No frame to fit on is an error."""
    indexer, coder = M.indexer_from_genes(masked, r, handle_invalid), M.label_coder_from_genes(masked)
    n_frames = sum(map(int, indexer.getOrDefault(indexer.counts))) // (2 * r + 1)
    chunks = FR.frame_chunks(masked, r, FR.CACHED_CHUNK, keys=["record_key"])
    tasks = FR.tasks_to_cache(masked.sparkSession, n_frames)
    return M.fit(chunks.repartition(*([tasks] if tasks else []), "record_key", "chunk_idx"), r, indexer, coder, max_depth, seed)


def _loaded_once(masked: DataFrame, *settings: int) -> PipelineModel:
    """As :func:`fit_on`, which reads its genes three times, with the labelled genes kept meanwhile."""
    kept = masked.select("record_key", "gene_id", "sequence", "mask").persist()
    try:
        return fit_on(kept, *settings)
    finally:
        kept.unpersist()


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted Naive Bayes parameters: one row per label code and frame position."""
    pipeline = fit_models(spark, data_dir)
    _, label_model, nb, _ = M.stages(pipeline)
    labels = label_model.labels
    pi = nb.pi.toArray()
    theta = nb.theta.toArray()
    rows = [
        (float(c), j, labels[c], float(pi[c]), float(theta[c][j])) for c in range(len(labels)) for j in range(theta.shape[1])
    ]
    return spark.createDataFrame(rows, "label_code double, position int, label string, log_prior double, log_theta double")


def score(spark: SparkSession, data_dir: str) -> DataFrame:
    pipeline = fit_models(spark, data_dir)
    return pipeline.transform(framing.test_frames(spark, data_dir))


def naive_bayes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = score(spark, data_dir)
    return scored.select(
        "record_key", "pos", "label", "indexed_label",
        vector_to_array("nb_raw").alias("nb_raw"),
        vector_to_array("nb_probability").alias("nb_probability"),
        "nb_prediction",
    )


def fit_and_score_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the four stages, save them, and score test frames with both models."""
    pipeline = fit_models(spark, data_dir)
    M.save(pipeline, work_dir(spark, "pipeline"))
    return pipeline.transform(framing.test_frames(spark, data_dir)).select(
        "record_key", "pos", "gene_id", "label", "indexed_label", "nb_prediction", "dt_prediction"
    )


def decision_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted tree as a table of nodes (heap numbering: children of n are 2n and 2n+1).

    Internal nodes carry the frame position they test and the code threshold
    (codes at most the threshold go left); leaves carry the predicted label code.
    """
    _, _, _, tree = M.stages(fit_models(spark, data_dir))
    rows = []
    stack = [(tree._java_obj.rootNode(), 1, 0)]
    while stack:
        node, node_id, depth = stack.pop()
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            rows.append((node_id, depth, False, int(split.featureIndex()), float(split.threshold()),
                         float(node.prediction()), float(node.impurity())))
            stack.append((node.leftChild(), 2 * node_id, depth + 1))
            stack.append((node.rightChild(), 2 * node_id + 1, depth + 1))
        else:
            rows.append((node_id, depth, True, None, None, float(node.prediction()), float(node.impurity())))
    return spark.createDataFrame(
        rows, "node_id long, depth int, is_leaf boolean, feature int, threshold double, prediction double, impurity double"
    )


def first_scored(pipeline, frames: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` frames by gene, record and position, scored.

    Scoring is per row, so the top ``n`` are taken first (a per-task top-k and
    one merge of ``n`` rows per task) and only those are scored.
    """
    first = frames.orderBy("gene_id", "record_key", "pos").limit(n)
    return pipeline.transform(first).select(
        "gene_id", "record_key", "pos", F.array_join("features", "").alias("features_text"),
        "indexed_label", "nb_prediction", "dt_prediction",
    ).orderBy("gene_id", "record_key", "pos")


def require_known_symbols(pipeline, masked_test_genes: DataFrame, r: int = framing.RADIUS) -> None:
    """Raise if any test frame holds a symbol or label that the fitted coders lack, without building frames."""
    indexer, label_model, _, _ = M.stages(pipeline)
    symbols = {row["token"] for row in FR.frame_token_counts(masked_test_genes, r).select("token").collect()}
    labels = {row["label"] for row in M.label_table(masked_test_genes).select("label").collect()}
    unseen = sorted(symbols - set(indexer.getLabels())) + sorted(labels - set(label_model.labels))
    if unseen:
        raise ValueError(f"test frames hold symbols that the training frames lack: {unseen}")


def prediction_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` scored test frames. Fails, as scoring all frames would, on any symbol not learned."""
    pipeline = fit_models(spark, data_dir)
    require_known_symbols(pipeline, sampling.test_genes(labelling.valid_masked(spark, data_dir)))
    preview = first_scored(pipeline, framing.test_frames(spark, data_dir), n)
    return preview.select("record_key", "pos", "features_text", "indexed_label", "nb_prediction", "dt_prediction")


def _per_model(scored: DataFrame) -> DataFrame:
    """Scored frames as one row per (model, frame) with the model's prediction."""
    stacked = F.inline(F.array(*[F.struct(F.lit(m).alias("model"), F.col(c).alias("prediction")) for m, c in MODELS]))
    return scored.select("record_key", "pos", "gene_id", "label", "indexed_label", stacked)


def correct_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_model(fit_and_score_models(spark, data_dir)).filter(F.col("prediction") == F.col("indexed_label")).select(
        "model", "record_key", "pos"
    )


def metrics_of(scored: DataFrame) -> DataFrame:
    """Per model, in one aggregation: frames, correct, exon frames, exon correct."""
    right = F.col("prediction") == F.col("indexed_label")
    exon = F.col("label") == "+"
    return _per_model(scored).groupBy("model").agg(
        F.count("*").alias("n_frames"),
        F.count_if(right).alias("n_correct"),
        F.count_if(exon).alias("n_exon_frames"),
        F.count_if(exon & right).alias("n_exon_correct"),
    )


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    m = metrics_of(fit_and_score_models(spark, data_dir))
    acc = F.try_divide(F.col("n_correct"), F.col("n_frames"))
    return m.select("model", "n_frames", "n_correct", acc.alias("accuracy"), (1 - acc).alias("error"))


def exon_error(spark: SparkSession, data_dir: str) -> DataFrame:
    m = metrics_of(fit_and_score_models(spark, data_dir))
    return m.select(
        "model", "n_exon_frames", "n_exon_correct",
        (1 - F.try_divide(F.col("n_exon_correct"), F.col("n_exon_frames"))).alias("exon_error"),
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    _, label_model, _, _ = M.stages(fit_models(spark, data_dir))
    names = F.array(*[F.lit(x) for x in label_model.labels])
    per = _per_model(fit_and_score_models(spark, data_dir))
    return per.groupBy("model", "label", F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_label")).agg(
        F.count("*").alias("n")
    )


def per_gene_error(spark: SparkSession, data_dir: str) -> DataFrame:
    per = _per_model(fit_and_score_models(spark, data_dir))
    wrong = F.col("prediction") != F.col("indexed_label")
    exon = F.col("label") == "+"
    return per.groupBy("model", "record_key", "gene_id").agg(
        F.count("*").alias("n_frames"),
        F.count_if(wrong).alias("n_wrong"),
        F.count_if(exon).alias("n_exon_frames"),
        F.count_if(exon & wrong).alias("n_exon_wrong"),
    ).select(
        "model", "record_key", "gene_id", "n_frames", "n_wrong", (F.col("n_wrong") / F.col("n_frames")).alias("error"),
        "n_exon_frames", "n_exon_wrong",
    )


def _predicted_and_true(spark: SparkSession, data_dir: str) -> DataFrame:
    """(record_key, gene_id, both): per test gene one character a base.

    ``B`` is an exon base predicted as one, ``P`` predicted only, ``T`` true only, ``-`` neither. The fitted
    stages are saved and loaded in a new session first.
    """
    path = work_dir(spark, "pipeline")
    M.save(fit_models(spark, data_dir), path)
    other = spark.newSession()
    loaded = M.load(path, other)
    _, label_model, _, _ = M.stages(loaded)
    plus_code = float(label_model.labels.index("+")) if "+" in label_model.labels else -1.0
    scored = loaded.transform(framing.test_frames(other, data_dir))
    predicted, true = F.col("dt_prediction") == plus_code, F.col("label") == "+"
    base = F.when(predicted & true, "B").when(predicted, "P").when(true, "T").otherwise("-")
    return _assembled(scored, base, "both")


def _assembled(scored: DataFrame, base: Column, name: str) -> DataFrame:
    """One string a gene from one character a frame.

    Characters are put together per chunk of positions and then per gene, so no single sort sees all positions of a
    long gene.
    """
    chunk = (F.col("pos") / F.lit(FR.DEFAULT_CHUNK)).cast("int")
    chars = scored.select("record_key", "gene_id", chunk.alias("chunk"), "pos", base.alias("c"))

    def joined(order: str, text: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, text))), lambda x: x[text]), "")

    chunks = chars.groupBy("record_key", "gene_id", "chunk").agg(joined("pos", "c").alias("s"))
    return chunks.groupBy("record_key", "gene_id").agg(joined("chunk", "s").alias(name))


def predicted_gene_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted and the true mask of every test gene, and how far they agree."""
    masks = _predicted_and_true(spark, data_dir)
    return masks.select(
        "record_key", "gene_id", F.length("both").cast("long").alias("n_bases"),
        F.translate("both", "BPT", "++-").alias("predicted_mask"),
        F.translate("both", "BPT", "+-+").alias("true_mask"),
        (count_chars("both", "B") + count_chars("both", "P")).alias("n_pred_exon"),
        (count_chars("both", "B") + count_chars("both", "T")).alias("n_true_exon"),
        (count_chars("both", "B") + count_chars("both", "-")).alias("n_agree"),
    )


def predicted_exon_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of predicted '+' per test gene, with how many of their bases are truly exonic."""
    return predicted_segments(_predicted_and_true(spark, data_dir))


def predicted_segments(masks: DataFrame) -> DataFrame:
    """Runs of ``B`` and ``P`` in ``both``; each run carries its own bases only, so time grows with the length."""
    runs = F.split("both", r"(?<=[BP])(?=[^BP])|(?<=[^BP])(?=[BP])", -1)
    measured = F.transform(
        runs,
        lambda run: F.struct(
            F.length(run).alias("len"), run.rlike("^[BP]").alias("plus"),
            (F.length(run) - F.length(F.translate(run, "B", ""))).alias("true"),
        ),
    )
    before = Window.partitionBy("record_key").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("run.len").over(before), F.lit(0)).cast("int")
    placed = masks.select("record_key", "gene_id", F.posexplode(measured).alias("n", "run")).withColumn("seg_start", start)
    return placed.where("run.plus").select(
        "record_key", "seg_start", "gene_id", (F.col("seg_start") + F.col("run.len")).alias("seg_end"),
        F.col("run.len").alias("seg_length"), F.col("run.true").alias("overlap_true"),
    )


def exon_level_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test gene: true and predicted exons, exact hits, true ones missed and predicted ones made up."""
    return exon_hits(_predicted_and_true(spark, data_dir))


def exon_hits(masks: DataFrame) -> DataFrame:
    """Exons counted in ``both``, which tells for every base who calls it exonic, in one pass over it for each count.

    A true exon is a run of ``B`` and ``T``, a predicted one of ``B`` and ``P``. They are the same exon where a run of
    ``B`` has neither beside it, and an exon that the other side misses altogether has no ``B``.
    """

    def runs(pattern: str, name: str) -> Column:
        return F.regexp_count("both", F.lit(pattern)).cast("long").alias(name)

    return masks.select(
        "record_key", "gene_id", runs("[BT]++", "n_true"), runs("[BP]++", "n_predicted"),
        runs("(?<![BPT])B++(?![PT])", "n_exact"), runs("(?<![BT])T++(?!B)", "n_missed"), runs("(?<![BP])P++(?!B)", "n_false"),
    )


def splice_site_motifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols around every true exon boundary, and around every predicted one of the test genes."""
    true = labelling.valid_masked(spark, data_dir)
    predicted = predicted_gene_masks(spark, data_dir).select("record_key", F.col("predicted_mask").alias("mask"))
    guessed = sampling.test_genes(loading.load_valid_genes(spark, data_dir)).join(predicted, "record_key")
    columns = ["gene_id", "sequence", "mask"]
    return boundary_motifs(
        true.select(F.lit("true").alias("source"), *columns).unionByName(
            guessed.select(F.lit("predicted").alias("source"), *columns)
        )
    )


def boundary_motifs(masked: DataFrame, r: int = framing.RADIUS) -> DataFrame:
    """``(source, split, site, offset, symbol, n, share)`` of the ``r`` symbols on either side of exon boundaries.

    An acceptor site begins an exon and a donor site ends one; the ends of a gene are neither.
    """
    groups = ["source", "split", "site"]
    changes = FR.label_changes(sampling.split_genes(masked), r, keys=["source", "split"]).where("before != ' ' and after != ' '")
    site = F.when(F.col("after") == "+", "acceptor").otherwise("donor")
    same = changes.groupBy("source", "split", site.alias("site"), "around").agg(F.count("*").alias("times"))
    counts = same.select(*groups, "times", F.posexplode(FR.chars(F.col("around"))).alias("k", "symbol")).groupBy(
        *groups, (F.col("k") - r).alias("offset"), "symbol"
    ).agg(F.sum("times").alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy(*groups, "offset")))


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each frame position adds to the decision tree, and how many splits test it."""
    _, _, _, tree = M.stages(fit_models(spark, data_dir))
    gains = tree.featureImportances.toArray()
    splits = decision_tree_model(spark, data_dir).where("not is_leaf").groupBy("feature").agg(F.count("*").cast("int").alias("n"))
    positions = spark.createDataFrame(
        [(p, p - framing.RADIUS, float(gains[p])) for p in range(2 * framing.RADIUS + 1)],
        "position int, offset int, importance double",
    )
    joined = positions.join(splits, positions["position"] == splits["feature"], "left")
    return joined.select("position", "offset", "importance", F.coalesce("n", F.lit(0)).alias("n_splits"))


def annotate_unannotated_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted exons of every gene without exon records, learned from all valid genes that have some.

    The fitted stages and the predicted exons are written to the shared folder, and the exons are read back from there.
    """
    annotated = labelling.valid_masked(spark, data_dir).where(F.size("exons") > 0)
    unannotated = loading.load_genes_with_exons(spark, data_dir).where(F.size("exons") == 0)
    pipeline = _loaded_once(annotated)
    folder = work_dir(spark, "annotation")
    M.save(pipeline, f"{folder}/pipeline")
    predict_exons(pipeline, unannotated).write.parquet(f"{folder}/exons")
    return spark.read.parquet(f"{folder}/exons")


def predict_exons(pipeline: PipelineModel, genes: DataFrame, r: int = framing.RADIUS) -> DataFrame:
    """``(record_key, gene_id, n_bases, exons)``: the stretches of each gene that the tree calls exonic."""
    indexer, coder, _, tree = M.stages(pipeline)
    frames = FR.frames(LB.with_mask(genes), r).drop("label")
    exonic = [F.col("dt_prediction") == float(code) for code, label in enumerate(coder.labels) if label == "+"]
    base = F.when(exonic[0], "+").otherwise("-") if exonic else F.lit("-")
    masks = _assembled(tree.transform(indexer.transform(frames)), base, "mask")
    return LB.with_segment_texts(genes, masks).select(
        "record_key", "gene_id", F.length("sequence").cast("long").alias("n_bases"), "exons"
    )


FOLD_SALT = "fold:42:"


def tune_frame_radius(spark: SparkSession, data_dir: str, radii: tuple[int, ...] = (3, 10), folds: int = 3) -> DataFrame:
    """Errors of both models at each radius, by cross-validation over the training genes; ``chosen`` marks the best.

    Each fold is scored by stages fitted on the other folds. Two rows of counts a fit reach the driver.
    """
    fold = hash_unit(FOLD_SALT, "gene_id") % folds
    genes = sampling.train_genes(labelling.valid_masked(spark, data_dir)).withColumn("fold", fold).persist()
    rows = []
    try:
        present = [row["fold"] for row in genes.select("fold").distinct().collect()]
        if not present:
            raise ValueError("no training frames: the training split is empty")
        for r in radii:
            for held_out in present:
                rest, asked = genes.where(F.col("fold") != held_out), genes.where(F.col("fold") == held_out)
                rows += [(r, *row) for row in metrics_of(_lenient(fit_on(rest, r)).transform(FR.frames(asked, r))).collect()]
    finally:
        genes.unpersist()
    return choose_radius(spark.createDataFrame(
        rows, "radius int, model string, n_frames long, n_correct long, n_exon_frames long, n_exon_correct long"
    ))


def _lenient(pipeline: PipelineModel) -> PipelineModel:
    """The same stages, leaving out frames with unknown symbols and giving unknown labels a code never predicted."""
    indexer, coder, *models = pipeline.stages
    return PipelineModel([indexer.copy().setHandleInvalid("skip"), coder.copy().setHandleInvalid("keep"), *models])


def choose_radius(fold_counts: DataFrame) -> DataFrame:
    """Sum counts over folds; the least error wins, then the smaller radius, then the model's name."""
    totals = fold_counts.groupBy("radius", "model").agg(
        F.sum("n_frames").alias("n_frames"), F.sum(F.col("n_frames") - F.col("n_correct")).alias("n_wrong"),
        F.sum("n_exon_frames").alias("n_exon_frames"),
        F.sum(F.col("n_exon_frames") - F.col("n_exon_correct")).alias("n_exon_wrong"),
    ).withColumn("error", F.try_divide("n_wrong", "n_frames"))
    best = Window.orderBy(F.asc_nulls_last("error"), "radius", "model")
    return totals.select(
        "radius", "model", "n_frames", "n_wrong", "error", "n_exon_frames", "n_exon_wrong",
        (F.row_number().over(best) == 1).alias("chosen"),
    )

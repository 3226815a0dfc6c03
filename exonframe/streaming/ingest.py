"""Ingest export lines as a stream and keep gene, exon and valid-gene tables current.

Lines of each file arrive in ascending ``line_pos``, in micro-batches of any
size. A record is complete once the next record of its file begins, a later
file of the stream has begun, or the input ends (:meth:`LineStreamIngest.flush`).

Each micro-batch is handled in ``foreachBatch``:

1. the open record of each file (its raw text so far) is read from the state
   written by the last committed batch, and its key seeds the record lookup
   of the new lines (:func:`exonframe.sources.lines.line_pieces`);
2. pieces are concatenated per record; per file, the record with the greatest
   key stays open, the others are complete;
3. complete records are parsed and written to ``records/<kind>``, malformed
   ones to ``quarantine/<kind>/batch_id=N``, and the open records to
   ``state/batch_id=N``.

Records lie in partitions of ``(bucket, batch_id)``, a hash bucket of the gene
id first. A batch re-run after a failure reads the state of the batch before
it, so it finds the same records and replaces its own partitions: no record is
lost or repeated across stops and restarts. State that no re-run can need any
more is removed by the run that wrote it.

With ``track_valid``, each batch also re-validates the genes it touched: gene
ids of new gene records and of new exon records. It reads only the buckets of
these ids. Each batch writes the current valid records of the touched ids as a
new version; the valid table is, per gene id, the rows of its newest version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exonframe.operators import genes as G
from exonframe.schema import GENE_COLUMNS
from exonframe.sources import lines as L
from exonframe.sources import records as R

_MIN_POS = -(1 << 63)

STATE_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("key", T.StructType([T.StructField("p", T.LongType()), T.StructField("c", T.IntegerType())])),
    T.StructField("raw", T.StringType()),
])

PARSERS = {"genes": R.parse_genes, "exons": R.parse_exons}

# Declared, as a batch may hold no record of a kind and so write no file to infer them from.
_PLACE = "bucket int, batch_id bigint"
RECORD_SCHEMAS = {
    "genes": f"record_key string, file_name string, gene_id string, exon_ids array<string>, sequence string, {_PLACE}",
    "exons": f"record_key string, file_name string, exon_id string, gene_id string, sequence string, {_PLACE}",
}


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def newest_batch(spark: SparkSession, folder: str) -> int | None:
    """The greatest batch id under ``folder`` whose write job committed (``_SUCCESS`` present)."""
    fs, _ = _hadoop_path(spark, folder)
    done = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "batch_id=*/_SUCCESS"))
    ids = [int(status.getPath().getParent().getName().split("=", 1)[1]) for status in done or []]
    return max(ids, default=None)


def bucket_of(gene_id, buckets: int):
    return F.pmod(F.xxhash64(gene_id), F.lit(buckets)).cast("int")


class LineStreamIngest:
    """Assemble records from streamed lines of one or more export kinds.

    ``root`` is a folder shared by the cluster; ``file_order`` optionally lists
    file names in stream order, so a file's last record closes when a later
    file begins.
    """

    def __init__(
        self,
        root: str,
        kinds: tuple[str, ...] = ("genes",),
        file_order: list[str] | None = None,
        block_lines: int = L.DEFAULT_BLOCK_LINES,
        buckets: int = 64,
        track_valid: bool = False,
    ):
        self.root = root.rstrip("/")
        self.kinds = kinds
        self.rank = {f: i for i, f in enumerate(file_order or [])}
        self.block_lines = block_lines
        self.buckets = buckets
        self.track_valid = track_valid
        self._own_state: list[int] = []

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _state(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Records left open by the batch before; a stream numbers its batches without gaps."""
        if batch_id == 0:
            return spark.createDataFrame([], STATE_SCHEMA)
        return spark.read.schema(STATE_SCHEMA).parquet(self.path("state", f"batch_id={batch_id - 1}"))

    def _keep_state(self, spark: SparkSession, state: DataFrame, batch_id: int) -> None:
        """Write the open records; drop this run's states from before the last batch, which no re-run reads."""
        state.write.mode("overwrite").parquet(self.path("state", f"batch_id={batch_id}"))
        for old in [b for b in self._own_state if b < batch_id - 1]:
            fs, path = _hadoop_path(spark, self.path("state", f"batch_id={old}"))
            fs.delete(path, True)
            self._own_state.remove(old)
        if batch_id not in self._own_state:
            self._own_state.append(batch_id)

    def _closed_files(self, files: list[str]) -> set[str]:
        ranked = [self.rank[f] for f in files if f in self.rank]
        if not ranked:
            return set()
        newest = max(ranked)
        return {f for f in files if f in self.rank and self.rank[f] < newest}

    def _assemble(self, lines: DataFrame, state: DataFrame, kind: str, final: bool):
        """Complete records of one kind, and the records left open."""
        st = state.filter(F.col("kind") == kind)
        open_keys = st.select("file_name", F.col("key").alias("open_key"), F.col("key.p").alias("open_first"))
        pieces = L.line_pieces(lines, self.block_lines, open_keys)
        tail = st.select("file_name", "key", F.lit(_MIN_POS).alias("line_pos"), F.lit(0).alias("k"), F.col("raw").alias("piece"))
        recs = L.concat_pieces(pieces.unionByName(tail)).persist()
        files = [r["file_name"] for r in recs.select("file_name").distinct().collect()]
        closed = sorted(self._closed_files(files))
        last = recs.groupBy("file_name").agg(F.max("key").alias("last_key"))
        flagged = recs.join(last, "file_name").withColumn(
            "is_open", F.lit(not final) & (F.col("key") == F.col("last_key")) & ~F.col("file_name").isin(closed)
        )
        return flagged, recs

    def process(self, batch: DataFrame, batch_id: int, final: bool = False) -> None:
        """Handle one micro-batch of ``(kind, file_name, line_pos, text)`` rows."""
        spark = batch.sparkSession
        state = self._state(spark, batch_id)
        batch = batch.persist()
        opened, cached = [], [batch]
        try:
            for kind in self.kinds:
                lines = batch.filter(F.col("kind") == kind).select("file_name", "line_pos", "text")
                flagged, recs = self._assemble(lines, state, kind, final)
                cached.append(recs)
                done = L.finish_records(flagged.filter(~F.col("is_open")).select("file_name", "key", "raw")).withColumn(
                    "kind", F.lit(kind)
                )
                self._write_records(PARSERS[kind](done), kind, batch_id)
                R.quarantine(done).write.mode("overwrite").parquet(self.path("quarantine", kind, f"batch_id={batch_id}"))
                opened.append(flagged.filter("is_open").select(F.lit(kind).alias("kind"), "file_name", "key", "raw"))
            new_state = opened[0]
            for o in opened[1:]:
                new_state = new_state.unionByName(o)
            if self.track_valid:
                self._merge_valid(spark, batch_id)
            self._keep_state(spark, new_state, batch_id)
        finally:
            for df in cached:
                df.unpersist()

    def _write_records(self, parsed: DataFrame, kind: str, batch_id: int) -> None:
        """Replace this batch's partitions of the record table; a large bucket is written by several tasks."""
        placed = parsed.withColumn("bucket", bucket_of(F.col("gene_id"), self.buckets)).withColumn("batch_id", F.lit(batch_id))
        placed.hint("rebalance", F.col("bucket")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "bucket", "batch_id"
        ).parquet(self.path("records", kind))

    def _merge_valid(self, spark: SparkSession, batch_id: int) -> None:
        new = [self._records(spark, k).where(F.col("batch_id") == batch_id).select("gene_id", "bucket") for k in self.kinds]
        affected = reduce(DataFrame.unionByName, new).distinct().persist()
        try:
            buckets = [r["bucket"] for r in affected.select("bucket").distinct().collect()]
            genes = self.read_records(spark, "genes", buckets).join(affected.select("gene_id"), "gene_id", "left_semi")
            exons = self.read_records(spark, "exons", buckets).join(affected.select("gene_id"), "gene_id", "left_semi")
            valid = G.with_ordered_exons(G.valid_genes(G.attach_exons(genes, exons, ordered=False)))
            valid.write.mode("overwrite").parquet(self.path("valid", "rows", f"batch_id={batch_id}"))
            affected.write.mode("overwrite").parquet(self.path("valid", "touched", f"batch_id={batch_id}"))
        finally:
            affected.unpersist()

    def _records(self, spark: SparkSession, kind: str) -> DataFrame:
        return spark.read.schema(RECORD_SCHEMAS[kind]).parquet(self.path("records", kind))

    def read_records(self, spark: SparkSession, kind: str, buckets: list[int] | None = None) -> DataFrame:
        """Complete records of one kind written so far (partition-pruned to ``buckets``)."""
        df = self._records(spark, kind)
        if buckets is not None:
            df = df.filter(F.col("bucket").isin(buckets))
        return df.drop("batch_id", "bucket")

    def read_quarantine(self, spark: SparkSession, kind: str) -> DataFrame:
        return spark.read.parquet(self.path("quarantine", kind)).drop("batch_id")

    def read_valid(self, spark: SparkSession) -> DataFrame:
        """Per gene id, the valid records of its newest version."""
        touched = spark.read.parquet(self.path("valid", "touched"))
        newest = touched.groupBy("gene_id").agg(F.max("batch_id").alias("batch_id"))
        rows = spark.read.parquet(self.path("valid", "rows"))
        return rows.join(newest, ["gene_id", "batch_id"], "left_semi").select(*GENE_COLUMNS)

    def flush(self, spark: SparkSession) -> None:
        """Close every open record once the input has ended; the ingest is then finished."""
        newest = newest_batch(spark, self.path("state"))
        next_id = 0 if newest is None else newest + 1
        empty = spark.createDataFrame([], "kind string, file_name string, line_pos bigint, text string")
        self.process(empty, next_id, final=True)

    def start(self, lines_stream: DataFrame, checkpoint: str, **trigger):
        """Start the streaming query; ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = lines_stream.writeStream.foreachBatch(lambda df, i: self.process(df, i)).option("checkpointLocation", checkpoint)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start()

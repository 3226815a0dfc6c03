"""Cut genes into sliding frames: one row per base with its 2r+1 neighbours and label.

Calling ``substring`` at every position of a whole gene is quadratic, because
Spark strings are UTF-8 and a substring walks from the start. So each padded
gene is first cut into chunks of ``chunk`` positions (a linear regex scan),
each extended by the ``2r`` characters that frames at its end need, and the
mask is cut at the same offsets without overlap. The chunks are then spread
over partitions by hash of (record, chunk), so one long gene no longer makes
one task emit all of its frames, and only then exploded into frames.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exonframe.functions.strings import FLANK_SYMBOL, ascii_upper

# Positions per chunk: short chunks keep each frame's substring walk short,
# at the cost of 2r repeated characters per chunk.
DEFAULT_CHUNK = 128

# Positions per chunk where chunks are cached and no frames are made of them.
CACHED_CHUNK = 1024
# Frames whose chunks one task keeps when they are cached: about 64 MB.
CACHED_FRAMES_PER_TASK = 32_000_000


def check_radius(r: int) -> None:
    if not isinstance(r, int) or r < 0:
        raise ValueError(f"frame radius must be a non-negative integer, got {r!r}")


def padded(sequence: Column | str, r: int) -> Column:
    """'X' * r + upper-cased sequence + 'X' * r."""
    seq = F.col(sequence) if isinstance(sequence, str) else sequence
    flank = F.lit(FLANK_SYMBOL * r)
    return F.concat(flank, ascii_upper(seq), flank)


def chars(text: Column) -> Column:
    """A string as an array of one-character strings (code points, never split halves)."""
    return F.split(text, "")


def frame_chunks(
    genes: DataFrame,
    r: int,
    chunk: int = DEFAULT_CHUNK,
    keys: list[str] | None = None,
    with_labels: bool = True,
) -> DataFrame:
    """``keys + (chunk_idx, n_pos, window, labels, marks)``: per chunk, the padded text its
    frames read, the labels of its positions, and the same labels after that of
    the position before; a space stands for the outside at either end of a gene.
    Needs columns ``sequence`` and, unless ``with_labels`` is false (``labels``
    and ``marks`` are then null), ``mask``."""
    check_radius(r)
    keys = ["record_key", "gene_id"] if keys is None else keys
    extra = (2 * r + chunk - 1) // chunk
    pat = F.lit(f"(?s).{{1,{chunk}}}")
    pieces = F.regexp_extract_all(padded("sequence", r), pat, 0)
    labels = F.regexp_extract_all(F.col("mask"), pat, 0) if with_labels else F.lit(None).cast("array<string>")
    n_chunks = F.ceil(F.col("L") / F.lit(chunk)).cast("int")

    def window(i: Column) -> Column:
        # Piece i and the next ``extra`` pieces, by index: slicing would copy the gene's whole array per chunk.
        following = [F.coalesce(F.try_element_at("pieces", i + 1 + k), F.lit("")) for k in range(extra + 1)]
        return F.substring(F.concat(*following), 1, chunk + 2 * r)

    per_chunk = F.transform(
        F.sequence(F.lit(0), n_chunks - 1),
        lambda i: F.struct(
            i.alias("chunk_idx"),
            F.least(F.lit(chunk), F.col("L") - i * chunk).alias("n_pos"),
            window(i).alias("window"),
            F.try_element_at("labels", i + 1).alias("labels"),
            F.concat(
                F.when(i == 0, " ").otherwise(F.right(F.try_element_at("labels", i), F.lit(1))),
                F.try_element_at("labels", i + 1),
                F.when(i == n_chunks - 1, " ").otherwise(""),
            ).alias("marks"),
        ),
    )
    # The length is taken once per gene, before the generator: an expression on
    # ``sequence`` after it would carry the whole gene into every chunk row.
    return (
        genes.filter(F.length("sequence") > 0)
        .select(*keys, F.length("sequence").alias("L"), pieces.alias("pieces"), labels.alias("labels"))
        .select(*keys, F.inline(per_chunk))
        .select(*keys, "chunk_idx", "n_pos", "window", "labels", "marks")
    )


def tasks_to_cache(spark: SparkSession, n_frames: int) -> int | None:
    """Into how many partitions the chunks of ``n_frames`` must go to be cached, or None where Spark's own choice is fine."""
    tasks = -(-n_frames // CACHED_FRAMES_PER_TASK)
    return tasks if tasks > spark.sparkContext.defaultParallelism else None


def spread(pieces: DataFrame, *keys: str) -> DataFrame:
    """Pieces of genes dealt to all shuffle partitions by ``keys``, before frames are cut from them.

    The number is given, so that Spark does not merge partitions that are small in pieces: in frames each of them is many
    times larger, and a few tasks would have all the work.
    """
    return pieces.repartition(int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def frames(
    genes: DataFrame,
    r: int,
    chunk: int = DEFAULT_CHUNK,
    keys: list[str] | None = None,
    rebalance: bool = True,
    as_text: bool = False,
    code: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """One row per base: ``keys + (pos, features, label)``.

    ``features`` is the array of the 2r+1 symbols centred on the base (or, with
    ``as_text``, ``frame_text``: the same symbols as one string); ``pos`` is
    0-based. Genes need ``sequence`` and ``mask``; an empty gene gives no rows.
    ``code`` turns an array of symbols into an array of as many codes, which
    ``features`` then holds. It sees each symbol once a chunk, not once for every frame around it.
    """
    keys = keys or ["record_key", "gene_id"]
    ch = frame_chunks(genes, r, chunk, keys)
    if rebalance:
        ch = spread(ch, "record_key", "chunk_idx")
    size = 2 * r + 1
    j = F.col("j")
    # Symbols are told apart before the generator, since each of them lies in 2r+1 frames.
    symbols = F.col("window") if as_text else chars(F.col("window"))
    ch = ch.select(*keys, "chunk_idx", "n_pos", (code(symbols) if code else symbols).alias("symbols"), "labels")
    exploded = ch.select(*keys, "chunk_idx", "symbols", "labels", F.explode(F.sequence(F.lit(0), F.col("n_pos") - 1)).alias("j"))
    return exploded.select(
        *keys,
        (F.col("chunk_idx") * chunk + j).cast("int").alias("pos"),
        F.substring("symbols", j + 1, size).alias("frame_text") if as_text else F.slice("symbols", j + 1, size).alias("features"),
        F.substring("labels", j + 1, 1).alias("label"),
    )


def label_changes(genes: DataFrame, r: int, chunk: int = DEFAULT_CHUNK, keys: list[str] | None = None) -> DataFrame:
    """``keys + (before, after, around)``: a row for each place where the label changes, both ends of the gene included.

    ``before`` and ``after`` are the labels on either side, a space outside the gene; ``around`` holds the ``r``
    symbols before the place and the ``r`` after it. Chunks of one label are passed over without looking at positions.
    """
    keys = ["record_key", "gene_id"] if keys is None else keys
    mixed = frame_chunks(genes, r, chunk, keys).where(F.translate("marks", "+", "") != "").where(
        F.translate("marks", "-", "") != ""
    )
    j = F.col("j")
    places = mixed.select(*keys, "window", "marks", F.explode(F.sequence(F.lit(1), F.length("marks") - 1)).alias("j"))
    sides = places.select(
        *keys, "window", "j", F.substring("marks", j, 1).alias("before"), F.substring("marks", j + 1, 1).alias("after")
    )
    return sides.where(F.col("before") != F.col("after")).select(
        *keys, "before", "after", F.substring("window", j, 2 * r).alias("around")
    )


def position_token_counts(genes: DataFrame, r: int) -> DataFrame:
    """``(label, position, token, n)``: how often frames with a label hold a symbol at a position.

    The symbol at the centre of a frame is the base itself, so each base is counted once there. From one position to
    the next, a stretch of equal labels only loses the symbol at its start and gains the one past its end. So the other
    positions follow from the symbols around the places where labels change, and no frame is built.
    """
    check_radius(r)
    size = 2 * r + 1
    centre = frames(genes, 0, keys=[], rebalance=False, as_text=True).groupBy("label", F.col("frame_text").alias("token")).agg(
        F.count("*").alias("n")
    )
    total = centre.select("label", "token", "n", F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("position"))
    if r == 0:
        return total.select("label", "position", "token", "n")
    changes = label_changes(genes, r, keys=[])
    ends = F.array(F.struct(F.col("before").alias("label"), F.lit(1).alias("step")), F.struct(F.col("after").alias("label"), F.lit(-1).alias("step")))
    steps = (
        changes.groupBy("before", "after", "around").agg(F.count("*").alias("times"))
        .select(F.posexplode(chars(F.col("around"))).alias("q", "token"), "times", ends.alias("ends"))
        .select("q", "token", "times", F.inline("ends"))
        .where("label != ' '").groupBy("label", "q", "token").agg(F.sum(F.col("step") * F.col("times")).alias("n"))
    )
    # A step between positions q and q + 1 counts for all positions on its far side, seen from the centre.
    beyond = F.when(F.col("q") >= r, F.sequence(F.col("q") + 1, F.lit(size - 1))).otherwise(F.sequence(F.lit(0), F.col("q")))
    signed = F.when(F.col("q") >= r, F.col("n")).otherwise(-F.col("n"))
    moved = steps.select("label", "token", signed.alias("n"), F.explode(beyond).alias("position"))
    counts = total.unionByName(moved).groupBy("label", "position", "token").agg(F.sum("n").cast("long").alias("n"))
    return counts.where("n > 0")


def frame_token_counts(genes: DataFrame, r: int, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """``(token, n)``: how often each symbol occurs over all frames of ``genes``, without building frames.

    The character at index ``m`` of a chunk's window lies in frames
    ``max(0, m - 2r) .. min(n_pos - 1, m)`` of that chunk, so it is counted once
    with that many frames as its weight. This explodes about ``chunk + 2r``
    characters per chunk instead of ``2r + 1`` per position, and the partial
    aggregation folds them per task before the shuffle. Needs ``sequence`` only.
    """
    ch = frame_chunks(genes, r, chunk, keys=[], with_labels=False).select("n_pos", "window")
    m = F.col("m")
    weight = F.least(F.col("n_pos") - 1, m) - F.greatest(F.lit(0), m - 2 * r) + 1
    exploded = ch.select("n_pos", F.posexplode(chars(F.col("window"))).alias("m", "token"))
    return exploded.groupBy("token").agg(F.sum(weight).cast("long").alias("n"))

"""The pipeline and the columns of the document jobs, from files. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import xxhash

import corpus_pipeline
from exonframe.llm import queries, sentence_pieces, simhash, token_records
from tests.llm.builders import ODD_TEXTS

GOOD = (
    "The old bridge over the river was built by the people of the town, and in spring many visitors come to see "
    "how the water rises under its arches while the mill turns slowly."
)
LEAK = "A farmer has seven brown hens and each hen lays two eggs in a week, so how many eggs does the farmer sell?"
ROWS = [
    *ODD_TEXTS,
    (20, GOOD), (21, GOOD), (21, GOOD),
    (22, "In winter the school at the end of our street opens late, because the teachers clear the snow from the yard before the children arrive."),
    (23, "My aunt told the class a story about her garden. " + LEAK + " Then she went home and made some soup for us."),
    (24, "Please write to the office of the library at anna.moss@example.org if you want to borrow one of the books that stand in the back room."),
]


def folder_of(spark, tmp_path, rows):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    made = [(i, t, None, "made up", None if t is None else len(t)) for i, t in rows]
    spark.createDataFrame(made, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, LEAK), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    kept = corpus_pipeline.run(spark, folder_of(spark, tmp_path, ROWS)).collect()
    texts = {r["doc_id"]: r["text"] for r in kept}
    assert len(kept) == len(texts) and {20, 22, 24} <= set(texts) and not {3, 4, 5, 6, 7, 21, 23} & set(texts)
    assert texts[20] == GOOD and "anna.moss" not in texts[24] and "borrow one of the books" in texts[24]
    library = sentence_pieces.PieceCodec(sentence_pieces.model_file()).library
    assert all(list(r["piece_ids"]) == library.encode(r["text"]) for r in kept)


def test_pipeline_takes_an_empty_table(spark, tmp_path):
    done = corpus_pipeline.run(spark, folder_of(spark, tmp_path, []))
    assert done.count() == 0 and "piece_ids" in done.columns


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_a_plain_count_of_votes():
    for _, text in ROWS:
        assert simhash.simhash(text) == plain_fingerprint(text)


def test_digests_and_places_of_documents(spark, tmp_path):
    rows = [(k, t) for k, (_, t) in enumerate(ROWS)]
    data_dir = folder_of(spark, tmp_path, rows)
    pieces = sentence_pieces.PieceCodec(sentence_pieces.model_file()).library
    tokens = token_records.TokenCodec(token_records.tokenizer_file()).library

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    want = {}
    for k, text in rows:
        ids = pieces.encode(text or "")
        want[k] = (len(ids), digest(",".join(map(str, ids))), digest(pieces.decode(ids)))
    assert {r[0]: tuple(r)[1:] for r in queries.document_pieces(spark, data_dir).collect()} == want

    want, start = {}, 0
    for k, text in rows:
        ids = np.array([*tokens.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want[k] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {r[0]: tuple(r)[1:] for r in queries.document_token_records(spark, data_dir).collect()} == want

    shards = {r["doc_id"]: (r["size"], r["text_crc32"]) for r in queries.document_shards(spark, data_dir).collect()}
    assert shards == {k: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for k, t in rows}

    found = {r["doc_id"]: r for r in queries.document_personal_data(spark, data_dir).collect()}
    mail = [(k, t.index("anna.moss@example.org")) for k, t in rows if "anna.moss" in (t or "")]
    for k, _ in rows:
        spans = ",".join(f"email:{at}:{at + 21}" for mailed, at in mail if mailed == k)
        assert (found[k]["n_email"], found[k]["base_sha256"]) == (bool(spans), digest(spans))

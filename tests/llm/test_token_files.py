import os
import zlib
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from hireloom.llm import queries
from hireloom.llm.token_files import read_token_files, write_token_files
from hireloom.llm.tokenization import Vocabulary
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_sample_columns,
    texts_by_id,
)
from tests.support import to_sorted_tuples

NAME = "word_bpe_49k.json"


def reference_encode(rows: list[tuple], end_id: int = 2) -> list[tuple]:
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{NAME}")
    token_offset = 0
    expected = []
    for doc_id, text in texts_by_id(rows).items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        expected.append(
            (doc_id, token_offset, len(ids), np.array(ids, "<u4").tobytes())
        )
        token_offset += len(ids)
    return expected


def encode_or_die(vocabulary: Vocabulary, *arguments):
    if (task_context := TaskContext.get()) and task_context.attemptNumber() == 0:
        os._exit(1)
    return vocabulary.encode(*arguments)


@pytest.fixture(scope="module")
def short_texts(spark, sample_dir, tmp_path_factory) -> tuple[Path, list[tuple]]:
    rows = [
        row
        for row in read_sample_columns(sample_dir, "documents", "doc_id", "text")
        if len(row[1]) < 1200
    ]
    token_dir = tmp_path_factory.mktemp("tokens") / "short [1]"
    write_token_files(
        documents(spark, rows[::-1]),
        str(token_dir),
        Vocabulary(NAME),
        2,
        sample_documents=150,
    )
    return token_dir, reference_encode(rows)


@pytest.mark.parametrize(
    "rows, end_id",
    [(EDGE_CASE_DOCUMENTS, 2), (EDGE_CASE_DOCUMENTS[:4], 70_000), ([], 2)],
)
def test_round_trip_across_multiple_files(spark, output, rows, end_id):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        write_token_files(documents(spark, rows), output, Vocabulary(NAME), end_id)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list(Path(output).glob("*.zst"))) > 1 or not rows
    assert to_sorted_tuples(read_token_files(spark, output)) == reference_encode(
        rows, end_id
    )


def test_files_are_dictionary_compressed_zstd_frames_in_id_order(short_texts):
    token_dir, expected = short_texts
    packed_ids = [
        np.frombuffer(ids, "<u4").astype("<u2").tobytes() for *_, ids in expected
    ]
    dictionary = zstandard.ZstdCompressionDict(
        (token_dir / "dictionary.zdict").read_bytes()
    )
    compressed = b"".join(path.read_bytes() for path in sorted(token_dir.glob("*.zst")))
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        compressed, read_across_frames=True
    )
    assert reader.readall() == b"".join(packed_ids)
    assert (
        zstandard.get_frame_parameters(compressed).dict_id == dictionary.dict_id() > 0
    )
    assert len(compressed) < 0.85 * sum(
        len(zstandard.compress(ids)) for ids in packed_ids
    )


def test_reads_selected_documents_by_offset(spark, short_texts):
    token_dir, expected = short_texts
    requested_df = documents(
        spark, [(row[0], "") for row in expected[::37] * 2] + [(-1, ""), (None, "")]
    )
    assert (
        to_sorted_tuples(read_token_files(spark, str(token_dir), requested_df))
        == expected[::37]
    )


def test_corruption_is_detected_and_isolated_to_one_document(spark, output):
    rows = [(1, "first text"), (2, "second text")]
    write_token_files(documents(spark, rows), output, Vocabulary(NAME), 2)
    index_entry = pq.read_table(f"{output}/index").sort_by("doc_id").to_pylist()[1]
    # Corrupt the last byte of the second frame and simulate an orphaned file from a failed task.
    content = bytearray((path := Path(output, index_entry["file"])).read_bytes())
    content[index_entry["offset"] + index_entry["size"] - 1] ^= 1
    path.write_bytes(content)
    Path(output, "ids-0000000-999999.zst").write_bytes(b"half written")
    assert (
        to_sorted_tuples(read_token_files(spark, output, documents(spark, rows[:1])))
        == reference_encode(rows)[:1]
    )
    with pytest.raises(PythonException, match="checksum"):
        to_sorted_tuples(read_token_files(spark, output))
    Path(output, "dictionary.zdict").write_bytes(b"another")
    with pytest.raises(ValueError, match="dictionary"):
        read_token_files(spark, output)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), output, Vocabulary(NAME), 2)


def test_worker_crash_during_write_causes_no_data_loss_or_duplicates(spark, output):
    vocabulary = Vocabulary(NAME)
    vocabulary.encode = partial(encode_or_die, Vocabulary(NAME))
    write_token_files(documents(spark, EDGE_CASE_DOCUMENTS), output, vocabulary, 2)
    indexed_files = set(pq.read_table(f"{output}/index")["file"].to_pylist())
    assert indexed_files < {path.name for path in Path(output).glob("*.zst")}
    assert to_sorted_tuples(read_token_files(spark, output)) == reference_encode(
        EDGE_CASE_DOCUMENTS
    )


def test_query_matches_reference_tokenizer(spark, sample_dir):
    expected = reference_encode(
        read_sample_columns(sample_dir, "documents", "doc_id", "text")
    )
    actual = to_sorted_tuples(queries.token_file_round_trip(spark, sample_dir))
    assert actual == [(*metadata, zlib.crc32(ids)) for *metadata, ids in expected]

"""Binary storage for token ids with random access to individual documents.

Each document is one Zstandard frame of little-endian ids. Short arrays compress poorly on their own,
so all frames share a compression dictionary trained on such arrays. The folder layout is:

- `ids-<part>-<attempt>.zst`: concatenated frames, sorted by `doc_id` within and across parts.
- `dictionary.zdict`: the compression dictionary, compatible with `zstd -D`.
- `index/`: Parquet with each document's `file`, byte `offset` and `size`, `n_tokens` and `start`.
- `manifest.json`: the dictionary and vocabulary hashes, and the dtype of the ids.

Spark commits the index, and the manifest is written last. A failed task attempt may leave an orphan
file, but the index never references it. The folder can be on any file system that PyArrow supports.
"""

import hashlib
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, octet_length, when, zeroifnull

from hireloom.llm.arrays import (
    lengths_to_offsets,
    slice_by_weight,
    run_length_encode,
    split_text_batches,
    pack_binary,
)
from hireloom.llm.corpus import document_texts, hash_sample
from hireloom.llm.tokenization import ID_TYPE, Vocabulary
from hireloom.operators.ordered import sort_for_write
from hireloom.runtime import ship_package, stage, get_shuffle_partitions
from hireloom.sources import filesystem

# Longer texts gain little from a dictionary and are not used to train it.
SHORT_TEXT_BYTES = 16 << 10
_TOKENS_PER_READ = 2 << 20
_INDEX_SCHEMA = "doc_id bigint, file string, offset bigint, size bigint, n_tokens bigint, start bigint"


@dataclass(frozen=True)
class Manifest:
    """Metadata that a reader needs to validate and decode the frames."""

    dictionary_sha256: str
    vocabulary_sha256: str
    id_type: str
    end_id: int


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    *,
    sample_documents: int = 2000,
    dictionary_bytes: int = 112_640,
    level: int = 3,
) -> None:
    """Tokenize each text, append `end_id` and write the ids to a new `folder` in `doc_id` order.

    The dictionary is trained on the short texts in a sample of at most `sample_documents`. A null or
    empty text is stored as just `end_id`, and a very long text is still a single frame. Rows with a
    null id are dropped, and duplicate ids are deduplicated by keeping the maximum text. Other
    columns are ignored; empty input produces a readable folder with no documents.
    """
    spark = docs.sparkSession
    if filesystem.exists(spark, folder):
        raise FileExistsError(f"token files need a new folder, but {folder} exists")
    ship_package(spark)
    texts_df = document_texts(docs)
    folder_uri = filesystem.qualify_path(spark, folder)
    id_type = "<u2" if max(vocabulary.largest_id(), end_id) < 1 << 16 else "<u4"
    short_texts_df = texts_df.withColumn(
        "text", when(octet_length("text") <= SHORT_TEXT_BYTES, col("text"))
    )
    sample = (
        hash_sample(short_texts_df, "doc_id", sample_documents)
        .toArrow()["text"]
        .drop_null()
    )
    dictionary = _train_dictionary(
        _encode_documents(sample, vocabulary, end_id, id_type), dictionary_bytes, level
    )
    fs, path = filesystem.resolve_arrow_path(folder_uri)
    fs.create_dir(path)
    _write_bytes(folder_uri, "dictionary.zdict", dictionary)
    manifest = Manifest(
        hashlib.sha256(dictionary).hexdigest(), vocabulary.sha256, id_type, end_id
    )
    broadcast_state = spark.sparkContext.broadcast((vocabulary, dictionary))
    entries = sort_for_write(texts_df, ["doc_id"]).mapInArrow(
        lambda batches: _write_part(
            batches, folder_uri, manifest, *broadcast_state.value, level
        ),
        _INDEX_SCHEMA,
    )
    _add_global_offsets(stage(entries)).write.parquet(f"{folder}/index")
    _write_bytes(
        folder_uri, "manifest.json", json.dumps(asdict(manifest), indent=2).encode()
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read `doc_id`, `start`, `n_tokens` and `ids` for all stored documents, or only those in `doc_ids_df`.

    `start` is the total token count of all preceding documents, and `ids` holds little-endian unsigned
    32-bit integers. Only the requested frames are read. A mismatched dictionary or corrupt frame raises.
    """
    ship_package(spark)
    folder_uri = filesystem.qualify_path(spark, folder)
    manifest = Manifest(**json.loads(_read_bytes(folder_uri, "manifest.json")))
    dictionary = _read_bytes(folder_uri, "dictionary.zdict")
    if hashlib.sha256(dictionary).hexdigest() != manifest.dictionary_sha256:
        raise ValueError(
            f"the dictionary in {folder} is not the one that its files were written with"
        )
    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(
        filesystem.literal(f"{folder}/index")
    )
    if doc_ids_df is not None:
        index_df = index_df.join(
            doc_ids_df.select("doc_id").distinct(), "doc_id", "left_semi"
        )
    # The index is far smaller than the frames, so set the partition count explicitly rather than by its size.
    return sort_for_write(
        index_df, ["doc_id"], get_shuffle_partitions(spark)
    ).mapInArrow(
        lambda batches: _read_frames(batches, folder_uri, manifest, dictionary),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _encode_documents(
    texts: pa.Array, vocabulary: Vocabulary, end_id: int, id_type: str
) -> list[np.ndarray]:
    ids, offsets = vocabulary.encode(texts, end_id)
    ids = ids.astype(id_type)
    return [ids[start:end] for start, end in pairwise(offsets.tolist())]


def _train_dictionary(id_arrays: list[np.ndarray], size: int, level: int) -> bytes:
    samples = [ids.tobytes() for ids in id_arrays]
    try:
        return zstandard.train_dictionary(
            size, samples, k=256, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little training data. Fall back to a raw-content dictionary, which can be arbitrary bytes.
        return b"".join(samples)[:size]


def _write_part(
    batches: Iterator[pa.RecordBatch],
    folder_uri: str,
    manifest: Manifest,
    vocabulary: Vocabulary,
    dictionary: bytes,
    level: int,
) -> Iterator[pa.RecordBatch]:
    """Write one partition to a file and yield its index entries, with `start` relative to that file."""
    chunks = split_text_batches(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    task_context, (fs, path) = TaskContext.get(), filesystem.resolve_arrow_path(
        folder_uri
    )
    file_name = (
        f"ids-{task_context.partitionId():07d}-{task_context.taskAttemptId()}.zst"
    )
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(level, compression_dict, write_checksum=True)
    tokens_written = 0
    with fs.open_output_stream(f"{path}/{file_name}", compression=None) as stream:
        for chunk in chain([first_chunk], chunks):
            id_arrays = _encode_documents(
                chunk["text"], vocabulary, manifest.end_id, manifest.id_type
            )
            frames = [compressor.compress(ids) for ids in id_arrays]
            frame_sizes, n_tokens = (
                np.array([len(value) for value in values])
                for values in (frames, id_arrays)
            )
            entries = {
                "doc_id": chunk["doc_id"],
                "file": pa.repeat(file_name, len(chunk)),
                "offset": stream.tell() + lengths_to_offsets(frame_sizes)[:-1],
                "size": frame_sizes,
                "n_tokens": n_tokens,
                "start": tokens_written + lengths_to_offsets(n_tokens)[:-1],
            }
            stream.write(b"".join(frames))
            tokens_written += n_tokens.sum()
            yield pa.record_batch(entries)


def _add_global_offsets(entries: DataFrame) -> DataFrame:
    """Convert each file-relative `start` to a global offset, using a running total of per-file token counts."""
    file_totals_df = entries.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    preceding_window = (
        Window.partitionBy(isnull("file"))
        .orderBy("file")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    file_offsets_df = file_totals_df.select(
        "file", zeroifnull(F.sum("tokens").over(preceding_window)).alias("before")
    )
    shifted_df = entries.join(file_offsets_df, "file").withColumn(
        "start", col("start") + col("before")
    )
    return shifted_df.select(*entries.columns)


def _read_frames(
    batches: Iterator[pa.RecordBatch],
    folder_uri: str,
    manifest: Manifest,
    dictionary: bytes,
) -> Iterator[pa.RecordBatch]:
    fs, path = filesystem.resolve_arrow_path(folder_uri)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for entries in chain.from_iterable(map(_split_contiguous_runs, batches)):
        frame_offsets = lengths_to_offsets(entries["size"].to_numpy()).tolist()
        with fs.open_input_file(f"{path}/{entries['file'][0]}") as file:
            frames = file.read_at(frame_offsets[-1], entries["offset"][0].as_py())
        payloads = [
            decompressor.decompress(frames[start:end])
            for start, end in pairwise(frame_offsets)
        ]
        ids = np.frombuffer(b"".join(payloads), manifest.id_type)
        n_tokens = np.array([len(payload) for payload in payloads]) // ids.itemsize
        yield pa.record_batch(
            {
                "doc_id": entries["doc_id"],
                "start": entries["start"],
                "n_tokens": n_tokens,
                "ids": pack_binary(ids.astype(ID_TYPE), lengths_to_offsets(n_tokens)),
            }
        )


def _split_contiguous_runs(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split index entries into size-bounded runs of adjacent frames in one file, so each run is a single read."""
    file_codes = entries["file"].dictionary_encode().indices.to_numpy()
    skipped_bytes = (
        entries["offset"].to_numpy()
        - lengths_to_offsets(entries["size"].to_numpy())[:-1]
    )
    _, run_lengths = run_length_encode(np.rec.fromarrays([file_codes, skipped_bytes]))
    for start, end in pairwise(lengths_to_offsets(run_lengths).tolist()):
        run = entries[start:end]
        yield from (
            run[rows]
            for rows in slice_by_weight(run["n_tokens"].to_numpy(), _TOKENS_PER_READ)
        )


def _write_bytes(folder_uri: str, file_name: str, content: bytes) -> None:
    fs, path = filesystem.resolve_arrow_path(folder_uri)
    with fs.open_output_stream(f"{path}/{file_name}") as stream:
        stream.write(content)


def _read_bytes(folder_uri: str, file_name: str) -> bytes:
    fs, path = filesystem.resolve_arrow_path(folder_uri)
    with fs.open_input_stream(f"{path}/{file_name}") as stream:
        return stream.read()

"""Tests for the size of the Arrow batches sent to Python workers during the block-wise neighbour search."""

from hireloom.llm import neighbour_shards
from hireloom.llm.index_blocks import best_neighbours
from hireloom.llm.retrieval_packing import pack_by_retrieval
from hireloom.llm.tokenization import Vocabulary
from tests.llm.support import documents
from tests.support import to_sorted_tuples

ARROW_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_each_arrow_batch_contains_one_block_pair(spark, tmp_path, monkeypatch):
    log_path = tmp_path / "batches"
    original_batch_size = spark.conf.get(ARROW_BATCH_ROWS)

    def spy_best_neighbours(batches):
        batches = list(batches)
        with log_path.open("a") as file:
            print(*map(len, batches), file=file)
        return best_neighbours(iter(batches))

    # Build the index in a single task so that both blocks land in one file and one task receives all block pairs.
    original_exact_neighbours = neighbour_shards.exact_neighbours
    monkeypatch.setattr(
        neighbour_shards,
        "exact_neighbours",
        lambda texts, corpus, *_, **__: original_exact_neighbours(texts, corpus, 1),
    )
    monkeypatch.setattr(neighbour_shards, "best_neighbours", spy_best_neighbours)
    doc_ids = range(neighbour_shards.MAX_BLOCK_DOCUMENTS + 2)
    docs_df = documents(spark, [(n, f"topic{n // 2} word{n}") for n in doc_ids])
    chunks_df = pack_by_retrieval(
        docs_df, Vocabulary("byte_bpe_50k.json"), end_id=1, window=2048
    )
    assert to_sorted_tuples(chunks_df.select("doc_id").distinct()) == [
        (n,) for n in doc_ids
    ]
    assert log_path.read_text().split() == ["1"] * 4
    assert spark.conf.get(ARROW_BATCH_ROWS) == original_batch_size

from hireloom.llm.__main__ import main
from tests.llm.support import read_sample_columns
from tests.support import to_sorted_tuples


def test_writes_query_result_as_parquet(spark, sample_dir, output):
    main(["benchmark_overlap", "--tables", sample_dir, "--output", output])
    assert to_sorted_tuples(spark.read.parquet(output), "doc_id") == sorted(
        read_sample_columns(sample_dir, "documents", "doc_id")
    )

import pytest
from pyspark.sql.functions import col, expr, length, spark_partition_id

from orebook.llm import queries, statements
from orebook.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    md5_bytes,
)
from tests.llm.corpus import documents
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
)


def test_query_matches_sql_without_python_udfs(spark, data_dir):
    result = queries.exact_duplicates(spark, data_dir)
    assert "Python" not in get_physical_plan(result)
    assert_matches_sql(result, statements.EXACT_DUPLICATES, data_dir)


def test_groups_only_identical_texts_and_treats_null_as_empty(spark):
    marked = mark_exact_duplicates(documents(spark, ["a", "A", "a ", "a", None, ""]))
    groups = [(0, 0, 2), (1, 1, 1), (2, 2, 1), (3, 0, 2), (4, 4, 2), (5, 4, 2)]
    assert_rows_equal(marked.drop("text"), [(*row, row[0] == row[1]) for row in groups])


def test_keeps_one_row_per_text_with_duplicate_rows_and_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (1, "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert_rows_equal(drop_exact_duplicates(docs), [(1, "a"), (None, "b"), (1, "c")])


@pytest.mark.parametrize("content_hash", [md5_bytes, length])
def test_splits_skewed_group_and_handles_hash_collisions(
    spark, as_on_a_cluster, content_hash
):
    text = expr("if(id % 3 = 1, 'same', string(id))").alias("text")
    docs = spark.range(0, 9000, 1, 8).select(col("id").alias("doc_id"), text)
    marked = mark_exact_duplicates(docs, keep="largest", content_hash=content_hash)
    expected = [
        (n, 8998, 3000, n == 8998) if n % 3 == 1 else (n, n, 1, True)
        for n in range(9000)
    ]
    assert_rows_equal(marked.drop("text"), expected)
    skewed_rows = marked.withColumn("task", spark_partition_id()).filter(
        "group_size > 1"
    )
    assert skewed_rows.select("task").distinct().count() > 3

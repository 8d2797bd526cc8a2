from pyspark.sql.functions import count, spark_partition_id

from tests.llm.corpora import create_documents_df, prose, make_document_rows
from tests.support import assert_same_rows
from tillroll.llm.columns import row_key
from tillroll.llm.decisions import join_decisions
from tillroll.llm.line_dedup import without_boilerplate
from tillroll.llm.simhash import drop_near_duplicates


def test_skewed_join_key_is_spread_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "12"})
    docs = spark.range(9000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "'same' AS text"
    )
    decisions_df = docs.groupBy(row_key().alias("key")).agg(count("*").alias("copies"))
    joined = (
        join_decisions(docs, decisions_df)
        .select("copies", spark_partition_id().alias("task"))
        .toPandas()
    )
    assert joined.copies.value_counts().to_dict() == {1: 6000, 3000: 3000}
    assert joined.task.value_counts().max() < 1000


def test_removes_boilerplate_from_all_rows_with_skewed_key(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        *make_document_rows(f"{prose(n)}\nbanner" for n in range(5)),
        *[(None, "banner\nown", "en", "hot", 10)] * 1500,
    ]
    expected = [
        *make_document_rows(prose(n) for n in range(5)),
        *[(None, "own", "en", "hot", 3)] * 1500,
    ]
    assert_same_rows(
        without_boilerplate(create_documents_df(spark, rows)),
        create_documents_df(spark, expected),
    )


def test_deduplication_keeps_at_most_one_row_per_skewed_key(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    canonical, original, duplicate, repeated, unique = make_document_rows(
        [prose(1, 9), prose(2, 9), prose(2, 9), prose(3), prose(4)]
    )
    docs = create_documents_df(
        spark, [*[canonical, duplicate] * 1500, original, repeated, repeated, unique]
    )
    assert_same_rows(
        drop_near_duplicates(docs),
        create_documents_df(spark, [canonical, original, repeated, unique]),
    )

import re

from pyspark.sql.functions import expr

from tallymill.llm.corpus import document_key, filter_kept_rows
from tallymill.session import default_settings
from tests.comparing import assert_rows


def _make_filter_results(docs_df):
    return docs_df.select(
        document_key().alias("doc"), expr("text != 'bad' AS kept")
    ).distinct()


def test_rows_are_partially_deduplicated_before_text_is_shuffled(spark):
    docs_df = spark.range(3000).selectExpr(
        "if(id < 2, id, NULL) AS doc_id", "if(id = 0, 'bad', 'same') AS text"
    )
    filter_results_df = spark.createDataFrame(_make_filter_results(docs_df).toArrow())
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        filtered_df = filter_kept_rows(docs_df, filter_results_df)
        plan = filtered_df._jdf.queryExecution().executedPlan().toString()
        assert_rows(filtered_df, [(1, "same"), (None, "same")])
    subplan_match = re.search(
        r"WindowGroupLimit [^\n]*Partial(.*?)Range", plan, re.DOTALL
    )
    assert subplan_match and "Exchange" not in subplan_match[1]


def test_filter_preserves_input_columns_and_their_order(spark):
    columns = ["odd`name", "text", "a.b", "doc_id"]
    docs_df = (
        spark.range(2)
        .selectExpr("array(id)", "if(id = 0, 'bad', 'good')", "7", "id")
        .toDF(*columns)
    )
    filtered_df = filter_kept_rows(docs_df, _make_filter_results(docs_df))
    assert filtered_df.columns == columns and list(
        map(tuple, filtered_df.collect())
    ) == [([1], "good", 7, 1)]

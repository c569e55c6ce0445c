from hearthmill.llm import queries
from tests.comparing import assert_same_table, connect_duckdb


def test_url_parsing_and_rule_verdicts_match_duckdb(spark, corpus_folder):
    verdicts_df = queries.url_verdicts(spark, corpus_folder)
    rule_verdicts_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )

    assert_same_table(
        rule_verdicts_df.toArrow(),
        connect_duckdb(corpus_folder).sql(queries.URL_VERDICTS_SQL).to_arrow_table(),
    )


def test_nearest_vectors_match_duckdb(spark, corpus_folder):
    expected = (
        connect_duckdb(corpus_folder).sql(queries.NEAREST_VECTORS_SQL).to_arrow_table()
    )

    assert expected.num_rows == 50
    assert_same_table(queries.nearest_vectors(spark, corpus_folder).toArrow(), expected)


def test_source_divergence_matches_duckdb(spark, corpus_folder):
    expected = (
        connect_duckdb(corpus_folder)
        .sql(queries.SOURCE_DIVERGENCE_SQL)
        .to_arrow_table()
    )

    assert set(expected["part"].to_pylist()) == {"pair", "term"}
    assert_same_table(
        queries.source_divergence(spark, corpus_folder).toArrow(), expected
    )

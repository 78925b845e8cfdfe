"""Building a vocabulary table of any size from text columns, and encoding texts against it.

Duplicate texts are common, so each distinct text is tokenized only once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsieve.functions.text import distinct_terms
from leadsieve.operators.joins import lookup
from leadsieve.operators.stacking import unpivot_text_columns
from leadsieve.sources.scratch import stored


def build_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return every `term` in each column, with its `word_count` and document frequency (`row_count`)."""
    texts_df = unpivot_text_columns(df, columns).groupBy("column_name", "text").count()
    terms_df = texts_df.select(
        "column_name", F.explode(distinct_terms("text")).alias("term"), "count"
    )
    term_counts_df = terms_df.groupBy("column_name", "term").agg(
        F.sum("count").alias("row_count")
    )
    word_count = F.when(F.col("term").contains(" "), 2).otherwise(1)
    return term_counts_df.select(
        "column_name", "term", word_count.alias("word_count"), "row_count"
    )


def encode_texts(
    df: DataFrame, vocabulary_df: DataFrame, output_cols: Mapping[str, str]
) -> DataFrame:
    """Replace each text column with its sorted in-vocabulary terms, and add an `unknown_terms` count.

    `output_cols` maps text columns to their encoded column names. Terms are keyed by the text's digest, so a long
    text is not copied once per term. The input is scanned twice, and the vocabulary should be materialized.
    """
    texts_df = unpivot_text_columns(df, list(output_cols)).distinct()
    terms_df = texts_df.select(
        "column_name",
        F.sha2("text", 256).alias("_digest"),
        F.explode(distinct_terms("text")).alias("term"),
    )
    known_terms_df = vocabulary_df.select(
        "column_name", "term", F.col("term").alias("known_term")
    )
    encodings_df = stored(
        lookup(terms_df, known_terms_df, ["column_name", "term"])
        .groupBy("column_name", "_digest")
        .agg(
            F.sort_array(F.collect_list("known_term")).alias("_known"),
            F.count_if(F.col("known_term").isNull()).cast("int").alias("_unknown"),
        )
    )

    digests_df = df.withColumns(
        {name: F.sha2(F.coalesce(name, F.lit("")), 256) for name in output_cols}
    )
    encoded_df = digests_df.withColumn("unknown_terms", F.lit(0))
    for name, output_col in output_cols.items():
        column_encodings_df = (
            encodings_df.filter(F.col("column_name") == name)
            .drop("column_name")
            .withColumnRenamed("_digest", name)
        )
        encoded_df = lookup(
            encoded_df, column_encodings_df, [name], row_keys=digests_df
        ).withColumns(
            {
                output_col: F.coalesce("_known", F.array()),
                "unknown_terms": F.expr("unknown_terms + coalesce(_unknown, 0)"),
            }
        )
        encoded_df = encoded_df.drop(name, "_known", "_unknown")
    return encoded_df.select(
        *(name for name in df.columns if name not in output_cols),
        *output_cols.values(),
        "unknown_terms"
    )

"""Tokenization and `label: value` extraction for free text in any script.

The tokenizer is defined as a SQL string so that a saved model can embed exactly the same expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadsieve.functions.columns import quoted

_ENTRY_PADDING = " \t\r\u00a0"


def _words_sql(col_name: str) -> str:
    return rf"regexp_extract_all(lower(coalesce({quoted(col_name)}, '')), r'[\p{{L}}\p{{N}}]+', 0)"


def terms_sql(col_name: str) -> str:
    """Build the SQL expression for the distinct unigrams and bigrams of a text column."""
    next_words = "slice(words, 2, size(words))"
    bigrams = f"zip_with(words, {next_words}, (word, next_word) -> concat_ws(' ', word, next_word))"
    # The one-element array binds `words`, so the text is tokenized only once. The last "bigram" is just the last word.
    return f"transform(array({_words_sql(col_name)}), words -> array_union(words, {bigrams}))[0]"


def distinct_words(col_name: str) -> Column:
    """Return the distinct lowercase alphanumeric tokens of a text column."""
    return F.array_distinct(F.expr(_words_sql(col_name)))


def distinct_terms(col_name: str) -> Column:
    """Return the distinct unigrams and space-separated bigrams of a text column."""
    return F.expr(terms_sql(col_name))


def extract_labelled_value(text: Column, label: str) -> Column:
    """Extract the first non-empty value among `label: value` entries delimited by `;` or newlines, ignoring case."""
    padding = f"[{_ENTRY_PADDING}]*+"
    pattern = rf"(?iu)(?:\A|[;\n]){padding}\Q{label}\E{padding}:{padding}([^;\n]+)"
    return F.nullif(
        F.rtrim(F.regexp_extract(text, pattern, 1), F.lit(_ENTRY_PADDING)), F.lit("")
    )

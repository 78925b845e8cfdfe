"""Corpus preparation for language model training: filtering, deduplication, mixing and export.

Document operators take a DataFrame with an integer `doc_id` and a `text` column; web page operators take `page_id`,
`url` and `html`. No other columns are read unless documented, so extra columns can have any name.
Empty input produces empty output.
"""

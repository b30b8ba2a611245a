"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

A documents table has an integer `doc_id` and a `text` column. Some operators also need `lang` and `source`. Unless an
operator documents otherwise:

- Null text is treated as an empty string. In any other column, null is treated as a distinct value.
- Texts are never truncated, regardless of length.
- Every row is a document, so duplicate rows are counted separately and each gets a result.
- Other columns pass through, unless overwritten by an output column with the same name.
- Empty input produces empty output.
"""

"""Text preprocessing for language model training.

Operators take documents with `doc_id` and `text`, plus `lang` and `source` where documented.
Unless an operator states otherwise:

- null text is treated as empty, and an empty table gives an empty result;
- a *word* is a run of characters other than ASCII whitespace (space, tab through carriage return);
- other columns are ignored regardless of name, and pass through when documents are returned.

Nothing else in the library depends on this package.
"""

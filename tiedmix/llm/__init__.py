"""Operators that turn raw text into training data for language models.

Nothing else in the library imports this package. All operators follow these conventions:

* Documents have a ``text`` column, plus a ``doc_id`` when an operator must choose between them.
  Null text is treated as empty. A null id is a valid id and sorts last.
* Texts are never truncated. An empty input produces an empty result with the usual schema.
* Extra columns never affect the result. When they are passed through, an output column overwrites
  any input column of the same name.
* Intermediate tables are checkpointed under ``spark.checkpoint.dir`` to survive executor loss.
"""

"""Small document tables with the rows that break careless code. All texts are made up for the tests."""

from __future__ import annotations

ODD_TEXTS = [
    (1, "The cat sat on the mat and looked at the old dog by the door of the house."),
    (2, "The cat sat on the mat and looked at the old dog by the door of the house."),
    (2, "The cat sat on the mat and looked at the old dog by the door of the house."),
    (3, None),
    (4, ""),
    (5, " \n\t "),
    (6, "word"),
    (None, "A row without an id, naïve café 漢字 🙂."),
    (7, "ab " * 30000),
]


def documents(spark, rows=ODD_TEXTS):
    """doc_id and text, with further columns whose names clash with those that the operators return."""
    clashing = "simhash string, kept string, score string, shard string, slot string, component_id string, spans string"
    filler = ("x",) * 7
    return spark.createDataFrame([(*row, *filler) for row in rows], f"doc_id long, text string, {clashing}")

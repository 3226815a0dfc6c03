"""Small input tables built in the tests."""

from __future__ import annotations


def lines_df(spark, files: dict[str, str], start_pos: int = 1, step: int = 1):
    """A line table from whole file texts: each file cut at '\\n' (the last newline ends the file)."""
    rows = []
    line_id = 0
    for name, text in files.items():
        body = text[:-1] if text.endswith("\n") else text
        for i, line in enumerate(body.split("\n") if text else []):
            line_id += 1
            rows.append((line_id, name, start_pos + i * step, line))
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_pos bigint, text string")

"""Landed tables from a few hand-written rows."""

from __future__ import annotations


def land(spark, folder, **tables) -> str:
    """Write each table (column names as one string, rows of texts) and return the folder.

    ``source_file`` is 'f.csv' and ``row_no`` counts from 1 unless the columns name them. Columns are texts, but for ``row_no``.
    """
    for name, (columns, rows) in tables.items():
        names = columns.split()
        if "row_no" not in names:
            rows = [(i, *row) for i, row in enumerate(rows, 1)]
            names = ["row_no", *names]
        if "source_file" not in names:
            rows = [("f.csv", *row) for row in rows]
            names = ["source_file", *names]
        types = {"row_no": "long", "cod_centro_custo": "long", "cells": "array<string>", "perfis": "array<string>"}
        schema = ", ".join(f"{n} {types.get(n, 'string')}" for n in names)
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)

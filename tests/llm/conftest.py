from __future__ import annotations

import pytest


@pytest.fixture
def table(spark):
    """Makes a small DataFrame from rows and a schema string."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)


@pytest.fixture
def documents(spark):
    """Documents of the smallest table folder, some of which are then odd: null, empty, repeated words."""
    from conftest import data_dir

    rows = [tuple(r) for r in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text").collect()]
    rows += [(1001, None), (1002, ""), (1003, " \n\t"), (1004, "word"), (1005, "Word"), (1006, "a b " * 300), (1007, rows[0][1] + " tail"), (1008, rows[0][1])]
    # A column that has the name of a result column.
    return spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, n_words string")

"""Documents that the tests of this folder share."""

from __future__ import annotations

import pytest

from made_up import SCHEMA, corpus


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)

from __future__ import annotations

import random

import duckdb
import pytest

from tallyfit.session import overridden
from tallyfit.sources.tables import table_path

# Low thresholds make a small corpus exercise the code paths for large and skewed data.
SKEW_SETTINGS = {
    "spark.tallyfit.taskRows": 200,
    "spark.tallyfit.llm.sampleOneIn": 2,
    "spark.tallyfit.llm.crowdedLines": 4,
    "spark.tallyfit.llm.tileLines": 1,
    "spark.tallyfit.llm.blockShingles": 3_000,
    "spark.tallyfit.llm.runRecords": 12,
    "spark.tallyfit.llm.suffixArrayBytes": 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
}


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture(params=["roomy", "crowded"])
def either_limits(request, spark):
    with overridden(spark, SKEW_SETTINGS if request.param == "crowded" else {}):
        yield


@pytest.fixture(scope="session")
def corpus(sample):
    """Return a function that runs SQL against the sample's documents, labels and pages."""
    connection = duckdb.connect()
    for name in ("documents", "labels", "pages"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{table_path(sample.path, name)}'"
        )
    return lambda query: connection.sql(query).fetchall()


@pytest.fixture(scope="session")
def sample_texts(corpus):
    return corpus("SELECT doc_id, text FROM documents ORDER BY doc_id")

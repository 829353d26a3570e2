import pytest


@pytest.fixture
def frame(spark):
    """Builds a small table from rows and a DDL schema, over several partitions."""
    return lambda rows, schema: spark.createDataFrame(rows, schema).repartition(3)

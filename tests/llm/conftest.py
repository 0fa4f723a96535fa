import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Build a DataFrame from rows and a schema, spread over a few partitions."""
    def build(rows, schema):
        return spark.createDataFrame(rows, schema).repartition(3)

    return build

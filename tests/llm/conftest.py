import pytest

from tests.llm.made_up import CLASHING_COLUMNS


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure("spark.sql.shuffle.partitions", 3)


@pytest.fixture
def table(spark):
    """Return a DataFrame factory that adds extra columns whose names collide with operators' internal columns."""

    def create_df(rows, schema="doc_id long, text string", partitions=2):
        df = spark.createDataFrame(list(rows), schema).coalesce(partitions)
        extra_columns = (
            f"'extra' AS `{name}`"
            for name in CLASHING_COLUMNS
            if name not in df.columns
        )
        return df.selectExpr("*", *extra_columns, "map('a', 1) AS tags")

    return create_df

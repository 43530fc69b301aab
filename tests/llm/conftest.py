import pytest

from acceltide.session import share_package


@pytest.fixture(scope="session", autouse=True)
def workers(spark):
    share_package(spark)


@pytest.fixture()
def documents(spark):
    """Documents with other columns, some of which are named like an operator's own."""
    def make(*rows):
        rows = [(i, text, "a", "x", "y") for i, text in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, id string, row string")
    return make

import os
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tests.llm.support import make_edge_case_documents


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    make_edge_case_documents(spark).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder of the tokenizer files.", pytrace=False
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def python_is_refused(monkeypatch):
    """Fail the test if a DataFrame written to Parquet or collected to Arrow runs Python on the executors."""

    def assert_no_python_udfs(df):
        assert not re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )

    write = DataFrameWriter.parquet
    collect = DataFrame.toArrow
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, *a, **k: assert_no_python_udfs(self._df) or write(self, *a, **k),
    )
    monkeypatch.setattr(
        DataFrame, "toArrow", lambda self: assert_no_python_udfs(self) or collect(self)
    )

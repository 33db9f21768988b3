import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession


@pytest.fixture(scope="session")
def session(spark: SparkSession) -> SparkSession:
    """Return an isolated session with automatic broadcast joins disabled."""
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    isolated_session.conf.set("spark.sql.shuffle.partitions", "4")
    return isolated_session


@pytest.fixture(scope="session")
def supplied(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def supplied_docs(supplied) -> dict[int, dict]:
    docs = pq.read_table(f"{supplied}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in docs}


@pytest.fixture(scope="session")
def supplied_quality(supplied) -> dict[int, int]:
    labels = pq.read_table(f"{supplied}/labels.parquet").to_pylist()
    return {row["doc_id"]: row["quality"] for row in labels}


@pytest.fixture
def python_is_refused(session, monkeypatch) -> None:
    """Fail any `write` or `toArrow` in `session` whose plan would run Python on the executors."""
    df_class = type(session.range(0))
    write = df_class.write.fget
    to_arrow = df_class.toArrow

    def check_plan(df: DataFrame) -> DataFrame:
        if df.sparkSession is session:
            plan = df._jdf.queryExecution().optimizedPlan().toString()
            assert not re.search("Python|Pandas|InArrow|LogicalRDD", plan)
        return df

    monkeypatch.setattr(df_class, "write", property(lambda df: write(check_plan(df))))
    monkeypatch.setattr(df_class, "toArrow", lambda df: to_arrow(check_plan(df)))

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from quartermill.session import setting


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing, so that small shuffles keep all their partitions."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield

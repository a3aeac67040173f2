from pyspark.sql import SparkSession

from payguard import session


def test_configure_sets_recommended_values():
    builder = session.configure(SparkSession.builder, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m"})
    options = builder._options
    assert options["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert options["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == "64m"
    assert options["spark.sql.session.timeZone"] == "UTC"

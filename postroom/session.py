"""SparkSession builder with default configuration tuned for the jobs."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

# These settings do not affect results, so any other session works too.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "postroom", **settings: str) -> SparkSession:
    """Get or create a SparkSession, with `settings` overriding the default configuration."""
    conf = SparkConf().setAll(list({**DEFAULT_SPARK_CONF, **settings}.items()))
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()

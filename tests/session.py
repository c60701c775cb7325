"""SparkSession setup for the test suite."""

from pyspark.sql import SparkSession

from wardhouse.session import build_session


def start_session() -> SparkSession:
    """Start a local session in a time zone with daylight saving to expose any time zone dependence."""
    conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        # Checksum files would double the number of small files that the tests write.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # The inputs are so small that full JIT optimization would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    spark = build_session("wardhouse-tests", conf)
    spark.sparkContext.setLogLevel("OFF")
    return spark

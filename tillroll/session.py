"""SparkSession setup for the CLI. Library functions use the session provided by the caller."""

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression adds significant planning overhead in iterative jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

DEFAULTS = {
    # Joins rely on adaptive query execution (AQE) to broadcast small tables at runtime and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming deduplication keeps state for every line seen, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_spark_session(builder: SparkSession.Builder | None = None) -> SparkSession:
    """Get or create a session, applying ``DEFAULTS`` unless overridden by the builder or ``spark-submit``."""
    spark = (
        (builder or SparkSession.builder)
        .appName("tillroll")
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    sc, defaults = spark.sparkContext, dict(DEFAULTS)
    if sc.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    spark_conf = sc.getConf()
    for key, value in defaults.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark

"""Read and write partial counts as MapReduce-compatible Hadoop SequenceFiles of `(Text, LongWritable)`.

Spark supports this format only on RDDs, so these are the two places where rows leave the DataFrame API.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.sources import storage


def write_counts(counts_df: DataFrame, key_col: str, count_col: str, path: str) -> None:
    """Write one key-value pair per row. Nulls are unsupported, so null keys become `""` and null counts 0.

    PySpark would choose a 32-bit or 64-bit type based on each value, so the rows stay in the JVM and are
    passed directly to the writer underlying `RDD.saveAsHadoopFile`.
    """
    spark = counts_df.sparkSession
    jvm = spark._jvm
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    df = counts_df.select(
        F.coalesce(key_col, F.lit("")), F.coalesce(count_col, F.lit(0)).cast("bigint")
    ).toDF("key", "count")
    pairs = getattr(df._jdf, "as")(
        encoders.tuple(encoders.STRING(), encoders.LONG())
    ).rdd()
    converter = jvm.JavaToWritableConverter()
    writables = jvm.JavaPairRDD.fromJavaRDD(
        jvm.PythonHadoopUtil.convertRDD(pairs, converter, converter).toJavaRDD()
    )
    class_names = ("io.Text", "io.LongWritable", "mapred.SequenceFileOutputFormat")
    with storage.publishing(spark, path) as staging_dir:
        writables.saveAsHadoopFile(
            staging_dir,
            *(jvm.Class.forName(f"org.apache.hadoop.{name}") for name in class_names),
        )


def read_counts(
    spark: SparkSession, path: str, key_col: str, count_col: str
) -> DataFrame:
    """Read pairs of a string key and a 32-bit or 64-bit count into the named columns."""
    return spark.createDataFrame(
        spark.sparkContext.sequenceFile(path),
        f"`{key_col}` string, `{count_col}` bigint",
    )

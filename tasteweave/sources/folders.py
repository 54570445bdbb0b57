"""File system helpers built on the Hadoop FileSystem API, so that they work with any cluster path."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and fully qualified Hadoop Path for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    return resolve(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def first_bytes(spark: SparkSession, path: str, n: int) -> bytes:
    """Read the first `n` bytes of a file, decompressing it as Spark's text reader would."""
    file_system, hadoop_path = resolve(spark, path)
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        file_system.getConf()
    ).getCodec(hadoop_path)
    stream = (
        codec.createInputStream(file_system.open(hadoop_path))
        if codec
        else file_system.open(hadoop_path)
    )
    try:
        return bytes(stream.readNBytes(n))
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List a directory's entry names in sorted order. A missing path gives an empty list; a file gives its own name."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def iter_data_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the non-empty files of a directory in name order, or `path` itself if it is a file."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"no file or folder at {path}")
    if file_system.isFile(hadoop_path):
        yield path
        return
    files_df = spark.read.format("binaryFile").load(path).filter("length > 0")
    last_path = ""
    while (
        next_file := files_df.filter(files_df.path > last_path)
        .select("path")
        .orderBy("path")
        .first()
    ):
        yield (last_path := next_file.path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path segments between the file system root and `path`."""
    return resolve(spark, path)[1].depth()

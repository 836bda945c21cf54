"""Lightweight file operations on any file system accessible to the Spark session."""

import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing

from pyspark.sql import SparkSession

_BYTE_ORDER_MARK = "\ufeff"
_MAX_PARALLEL_REQUESTS = 16


class HadoopFileSystem:
    """Hadoop FileSystem API wrapper for listings, marker files and headers, not for table data."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._new_path = self._java("org.apache.hadoop.fs.Path")

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def absolute(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, independent of the working directory."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def matches(self, pattern: str, last: int | None = None) -> list[str]:
        """Return the paths matching a glob, sorted by name, optionally only the ``last`` N."""
        fs, hadoop_path = self._locate(pattern)
        statuses = fs.globStatus(hadoop_path) or []
        indices = range(len(statuses))[-last if last else 0 :]
        return [statuses[index].getPath().toString() for index in indices]

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(text.encode())

    def write_new(self, path: str, text: str) -> bool:
        """Create a file atomically. Return False if the path already exists."""
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path):
            return False
        temp_path = self._new_path(
            hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        return not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path)

    def scratch_folder(self, parent: str, scope: ExitStack | None = None) -> str:
        """Create an empty directory that is deleted when ``scope`` or the application exits."""
        path = f"{parent}/scratch-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        if scope is None:
            fs.deleteOnExit(hadoop_path)
        else:
            scope.callback(fs.delete, hadoop_path, True)
        return path

    def first_lines(self, paths: list[str]) -> list[str]:
        """Return the first non-blank line of each text file, decompressing it if needed."""
        codec_factory = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._conf)
        buffered_reader_cls = self._java("java.io.BufferedReader")
        stream_reader_cls = self._java("java.io.InputStreamReader")

        def read_first_line(path: str) -> str:
            fs, hadoop_path = self._locate(path)
            stream = fs.open(hadoop_path)
            if codec := codec_factory.getCodec(hadoop_path):
                stream = codec.createInputStream(stream)
            with closing(
                buffered_reader_cls(stream_reader_cls(stream, "UTF-8"))
            ) as reader:
                lines = (
                    line.lstrip(_BYTE_ORDER_MARK)
                    for line in iter(reader.readLine, None)
                )
                return next((line for line in lines if line.strip()), "")

        with ThreadPoolExecutor(_MAX_PARALLEL_REQUESTS) as pool:
            return list(pool.map(read_first_line, paths))

    def parquet_columns(self, path: str) -> set[str] | None:
        """Return a Parquet table's top-level columns from one footer, or None if it has no files."""
        status = self._first_data_file(path)
        if status is None:
            return None
        input_file_cls = self._java("org.apache.parquet.hadoop.util.HadoopInputFile")
        reader_cls = self._java("org.apache.parquet.hadoop.ParquetFileReader")
        with closing(
            reader_cls.open(input_file_cls.fromStatus(status, self._conf))
        ) as reader:
            schema = reader.getFileMetaData().getSchema()
        data_columns = {
            schema.getFieldName(index) for index in range(schema.getFieldCount())
        }
        dir_names = status.getPath().toString().split("/")[:-1]
        return data_columns | {
            name.partition("=")[0] for name in dir_names if "=" in name
        }

    def _first_data_file(self, path: str):
        fs, hadoop_path = self._locate(path)
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            status = entries.next()
            if status.getPath().getName().startswith(("_", ".")):
                continue
            if status.isFile():
                return status
            if nested_status := self._first_data_file(status.getPath().toString()):
                return nested_status
        return None

    def _locate(self, path: str):
        hadoop_path = self._new_path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)

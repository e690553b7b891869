"""File operations on any Hadoop file system (local, HDFS, object stores),
through the same configuration Spark uses for its reads and writes."""

from __future__ import annotations

from pyspark.sql import SparkSession


class LakeFileSystem:
    """Small wrapper over ``org.apache.hadoop.fs.FileSystem`` for the few
    operations Spark's writers do not cover: existence checks, listing one
    folder, renaming a written part file and removing the commit marker."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _resolve(self, path: str):
        jpath = self._jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self._conf), jpath

    def qualify(self, path: str) -> str:
        """The path with scheme and authority, as Spark reports file paths."""
        fs, jpath = self._resolve(path)
        return fs.makeQualified(jpath).toString()

    def exists(self, path: str) -> bool:
        """Whether the path exists."""
        fs, jpath = self._resolve(path)
        return bool(fs.exists(jpath))

    def is_dir(self, path: str) -> bool:
        """Whether the path is an existing folder."""
        fs, jpath = self._resolve(path)
        return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())

    def list_files(self, folder: str) -> list[tuple[str, int]]:
        """(qualified path, length) of the files directly inside ``folder``."""
        fs, jpath = self._resolve(folder)
        return [
            (status.getPath().toString(), int(status.getLen()))
            for status in fs.listStatus(jpath)
            if status.isFile()
        ]

    def glob(self, pattern: str) -> list[str]:
        """Paths matching a glob pattern (empty when none match)."""
        fs, jpath = self._resolve(pattern)
        statuses = fs.globStatus(jpath)
        return [] if statuses is None else [s.getPath().toString() for s in statuses]

    def first_file(self, folder: str, prefix: str) -> str | None:
        """Name of one file in ``folder`` that begins with ``prefix``, without listing them all."""
        fs, jpath = self._resolve(folder)
        statuses = fs.listStatusIterator(jpath)
        while statuses.hasNext():
            name = statuses.next().getPath().getName()
            if name.startswith(prefix):
                return name
        return None

    def move(self, src: str, dst: str) -> None:
        """Rename a file or folder, creating the folder it goes to."""
        fs, jdst = self._resolve(dst)
        fs.mkdirs(jdst.getParent())
        self.rename(src, dst)

    def rename(self, src: str, dst: str) -> None:
        """Rename a file within one file system, failing loudly."""
        fs, jsrc = self._resolve(src)
        _, jdst = self._resolve(dst)
        if not fs.rename(jsrc, jdst):
            raise OSError(f"could not rename {src} to {dst}")

    def delete_written_file(self, path: str) -> None:
        """Delete one file that the current job wrote (never a folder).

        On a checksummed local file system the hidden checksum beside it goes too.
        """
        fs, jpath = self._resolve(path)
        if fs.exists(jpath):
            if fs.getFileStatus(jpath).isDirectory():
                raise IsADirectoryError(path)
            fs.delete(jpath, False)
        self.drop_checksum(path)

    def delete_written_folder(self, path: str) -> None:
        """Delete a folder that the current job wrote, with everything in it."""
        fs, jpath = self._resolve(path)
        if fs.exists(jpath):
            if not fs.getFileStatus(jpath).isDirectory():
                raise NotADirectoryError(path)
            fs.delete(jpath, True)

    def drop_checksum(self, path: str) -> None:
        """Remove the hidden ``.name.crc`` file a checksummed file system keeps beside ``path``."""
        fs, jpath = self._resolve(path)
        checksum_cls = self._jvm.org.apache.hadoop.fs.ChecksumFileSystem
        if checksum_cls._java_lang_class.isInstance(fs):
            crc = fs.getChecksumFile(jpath)
            raw = fs.getRawFileSystem()
            if raw.exists(crc):
                raw.delete(crc, False)

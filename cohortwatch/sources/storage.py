"""Storage for intermediate tables and versioned job outputs on any Hadoop-compatible file system.

Intermediate tables are written to the shared ``spark.checkpoint.dir`` folder, so they survive executor
loss. Job outputs are *published*: each run writes a new version folder and adds a commit marker on
completion, and readers use the latest committed version. A rerun therefore replaces an output atomically,
a failed run leaves the previous output in place, and no job has to delete files it did not create.
"""

import logging
import tempfile
import uuid
from collections import deque
from collections.abc import Collection, Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_SETTING = "spark.cohortwatch.outputDir"
PUBLISHED_MARKER = "_PUBLISHED"
SOURCE_MARKER_PREFIX = "_BUILT_FROM_"

log = logging.getLogger(__name__)


class MissingInputError(FileNotFoundError):
    """Raised when a required job input is missing or only partially written."""


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _mark(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def _basename(folder: str) -> str:
    return folder.rsplit("/", 1)[-1]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a manifest."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a text file written by ``write_text_file``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so other libraries resolve it to the same location as Spark."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. It must be configured except in local mode, which falls back to a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="cohortwatch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the checkpoint folder. It is deleted when the application exits."""
    folder = f"{get_checkpoint_folder(spark)}/cohortwatch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def output_path(spark: SparkSession, job_name: str) -> str:
    """Return a built-in job's output path under ``spark.cohortwatch.outputDir``, or a new scratch folder if unset."""
    folder = spark.conf.get(OUTPUT_SETTING, None) or create_scratch_folder(spark)
    return f"{folder.rstrip('/')}/{job_name}"


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a new Parquet table and return a DataFrame backed by the written files."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch folder and read it back, computing it once and truncating its lineage."""
    return write_table(df, f"{create_scratch_folder(df.sparkSession)}/rows")


def list_versions(spark: SparkSession, path: str) -> list[str]:
    """List the published version folders under ``path``, oldest first."""
    fs, pattern = _get_fs_and_path(spark, f"{path}/v*/{PUBLISHED_MARKER}")
    markers = fs.globStatus(pattern) or []
    return sorted(
        f"{path}/{marker.getPath().getParent().getName()}" for marker in markers
    )


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Return the latest published version folder under ``path``, or ``None`` if there is none."""
    return max(list_versions(spark, path), default=None)


def require_version(spark: SparkSession, path: str) -> str:
    """Return the latest published version folder under ``path``, raising if the output is missing or incomplete."""
    folder = latest_version(spark, path)
    if folder is None:
        reason = "was left half written" if exists(spark, path) else "is absent"
        raise MissingInputError(f"{path} {reason}; run the job that writes it first.")
    return folder


def is_built_from(spark: SparkSession, folder: str | None, source: str) -> bool:
    """Return whether the version folder was published from ``source``."""
    return folder is not None and exists(
        spark, f"{folder}/{SOURCE_MARKER_PREFIX}{_basename(source)}"
    )


@contextmanager
def publish(spark: SparkSession, path: str, source: str | None = None) -> Iterator[str]:
    """Yield a new version folder under ``path`` and commit it as the current version if the block succeeds.

    ``source`` identifies the input, such as an upstream version folder or a micro-batch, so that a restarted
    job can tell whether it was already processed. Concurrent writers to the same output are not supported.
    """
    previous_version = latest_version(spark, path)
    version_number = (
        int(_basename(previous_version)[1:].split("-")[0]) + 1
        if previous_version
        else 1
    )
    # The random suffix prevents a retry from colliding with a failed attempt at the same version number.
    folder = f"{path}/v{version_number:09d}-{uuid.uuid4().hex[:8]}"
    yield folder
    if source:
        _mark(spark, f"{folder}/{SOURCE_MARKER_PREFIX}{_basename(source)}")
    _mark(spark, f"{folder}/{PUBLISHED_MARKER}")
    log.info("Published %s", folder)


def job_folder(spark: SparkSession, job_name: str) -> AbstractContextManager[str]:
    """Return a ``publish`` context with an empty version folder, for built-in jobs that must not reuse prior output."""
    return publish(spark, output_path(spark, job_name))


class FolderTracker:
    """Tracks the folders created by this run, so that cleanup never deletes any others."""

    def __init__(self):
        self._made = set()

    def add(self, *folders: str) -> None:
        """Track newly created folders."""
        self._made.update(folders)

    def remove_all_but(
        self, spark: SparkSession, retained_folders: Collection[str]
    ) -> None:
        """Delete all tracked folders except ``retained_folders``."""
        for folder in self._made.difference(retained_folders):
            fs, hadoop_path = _get_fs_and_path(spark, folder)
            fs.delete(hadoop_path, True)
            self._made.remove(folder)


class RollingOutput:
    """An output published repeatedly within one run, for example after every micro-batch.

    Only the latest ``kept`` versions created by this instance are retained. Versions from other runs are never deleted.
    """

    def __init__(self, path: str, kept: int):
        self.path = path
        self._own = FolderTracker()
        self._newest = deque(maxlen=kept)

    @contextmanager
    def publish(self, spark: SparkSession, source: str | None = None) -> Iterator[str]:
        """Publish a version with the module-level ``publish``, then delete versions beyond the retention limit."""
        with publish(spark, self.path, source) as folder:
            yield folder
        self._own.add(folder)
        self._newest.append(folder)
        self._own.remove_all_but(spark, self._newest)


def publish_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    source: str | None = None,
) -> DataFrame:
    """Publish ``df`` as a single-table output and return a DataFrame backed by the written files."""
    with publish(df.sparkSession, path, source) as folder:
        return write_table(df, f"{folder}/rows", partition_by)


def get_published_table_folder(spark: SparkSession, path: str) -> str:
    """Return the Parquet folder most recently written by ``publish_table`` for ``path``."""
    return f"{require_version(spark, path)}/rows"

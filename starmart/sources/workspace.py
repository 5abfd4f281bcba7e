"""Where jobs keep the tables they write.

Jobs write below the shared folder the cluster names in
``spark.checkpoint.dir`` (every executor can reach it), falling back to the
SQL warehouse folder when that setting is absent.  Each run writes into a
new, uniquely named folder.  Only files that the same run wrote are ever removed.
"""

import hashlib
from pathlib import Path
import re
import time
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = _context(spark)
    if not root and sc is not None:
        root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith(("file:", "/")) and sc is not None and not sc.master.startswith("local"):
            raise ValueError("Executors cannot share a local folder: set spark.checkpoint.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: keep the configured folder, or
    use one below the warehouse folder when none is configured."""
    sc = _context(spark)
    if sc is None:
        return shared_root(spark)
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = f"{shared_root(spark)}/starmart-checkpoints"
    sc.setCheckpointDir(folder)
    return folder


def default_parallelism(spark: SparkSession) -> int:
    """Task slots of the cluster (the default number of partitions)."""
    sc = _context(spark)
    if sc is not None:
        return sc.defaultParallelism
    return int(spark.conf.get("spark.default.parallelism", "8"))


def session_id(spark: SparkSession) -> str:
    """An id of the running application, for caching per session."""
    return spark.conf.get("spark.app.id", None) or str(id(spark))


def code_fingerprint() -> str:
    """A digest of this package's source, so output written by one version of
    the code is never mistaken for output of another."""
    global _FINGERPRINT
    if _FINGERPRINT is None:
        root = Path(__file__).resolve().parent.parent
        h = hashlib.sha1()
        for f in sorted(root.rglob("*.py")):
            h.update(f.relative_to(root).as_posix().encode("utf-8"))
            h.update(f.read_bytes())
        _FINGERPRINT = h.hexdigest()[:10]
    return _FINGERPRINT


_FINGERPRINT = None


def input_version(spark: SparkSession, *paths: str) -> str:
    """Changes whenever a file under ``paths`` is added, removed or rewritten.
    Reads names, sizes and times of the files, not their content."""
    found = []
    for path in paths:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        entry = F.xxhash64("path", "length", F.unix_micros("modificationTime"))
        found.append(files.agg(F.concat_ws("-", F.count(F.lit(1)), F.hex(F.bit_xor(entry)))).first()[0])
    return ".".join(found)


def job_folder(spark: SparkSession, job: str, source: str, version: str = "") -> str:
    """A stable folder for one job over one input location, version of that input
    and version of the code."""
    tag = re.sub(r"[^A-Za-z0-9]+", "_", source.rstrip("/").split("/")[-1])[:40]
    digest = hashlib.sha1(f"{source}{version}".encode("utf-8")).hexdigest()[:10]
    return f"{shared_root(spark)}/starmart/{code_fingerprint()}/{job}/{tag}-{digest}"


def new_run_id() -> str:
    """A sortable, unique run id: UTC time then random suffix.

    The clock is read once.  Seconds and fractions of two readings may belong to different
    seconds, and a load whose id sorts before the last one would be lost.
    """
    seconds, fraction = divmod(time.time_ns(), 10**9)
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime(seconds))}-{fraction:09d}-{uuid.uuid4().hex[:8]}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run has written itself."""
    sc = spark.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)

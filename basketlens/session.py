"""Session helpers: a local session for development and reliable checkpoints.

Jobs that must see the same intermediate result twice (global ranks,
running totals, iterative model fits) cut their lineage with a reliable
``DataFrame.checkpoint()`` into the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "basketlens") -> SparkSession:
    """A local session with the settings the library assumes (UTC, AQE,
    no web UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    prepare_session(spark)
    return spark


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (the Pandas
    UDF kernels live in it), as ``--py-files`` would: zip it once and add
    the archive to the context."""
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="basketlens-pkg-"), "basketlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (sale times are naive shop time),
    make sure a checkpoint folder is known and the package reaches the
    executors."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    checkpoint_dir(spark)
    ship_package(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session.

    Read from the running context or from ``spark.checkpoint.dir``. A local
    session without one gets a fresh temporary folder; a cluster session
    without one is an error, because a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
            "so that checkpoints survive executor loss"
        )
    folder = tempfile.mkdtemp(prefix="basketlens-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


#: Parquet settings for tables whose rows are megabytes long. Without them the
#: writer first looks at its buffer after a hundred rows, and readers load as many at once.
LONG_ROWS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}


def written(df: DataFrame, **options: int) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.
    ``options`` go to the Parquet writer.

    Like a checkpoint, but compact, and Spark knows the size of the result:
    joins with a small one are planned without shuffling the other side. The
    files go with the checkpoint folder.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), f"table-{uuid.uuid4().hex}")
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Later reads see exactly the rows written, so values that depend on
    partition layout (such as ``monotonically_increasing_id``) stay fixed
    across re-evaluation and executor loss.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

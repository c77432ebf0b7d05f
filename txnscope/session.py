"""Session helpers: settings the jobs rely on and a shared scratch location.

The jobs never create a session of their own when one is handed to them; these
helpers only fill in what is unset.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs assume. Timestamps are wall-clock (timestamp_ntz) throughout,
# so the time zone only matters for formatting times that carry one.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "txnscope", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or one already set
    on the context). Only a local session may leave it unset: a fresh temporary folder is
    then created and registered.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) use the server's setting.
        if configured:
            return configured
        raise RuntimeError("spark.checkpoint.dir must be set for this session") from None
    current = sc.getCheckpointDir()
    if current:
        return current
    if not configured and not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder that all machines share")
    folder = configured or tempfile.mkdtemp(prefix="txnscope-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder (not created)."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def ship_code(*modules) -> None:
    """Send this package's Python functions to executors by value.

    Functions run by ``mapInPandas`` / ``applyInPandas`` are pickled; by default a
    module-level function travels as a reference that executors must import.
    Registering the package (and any extra modules given) for pickling by value
    lets executors run them without installing the package.
    """
    import txnscope
    from pyspark import cloudpickle

    for module in (txnscope, *modules):
        cloudpickle.register_pickle_by_value(module)

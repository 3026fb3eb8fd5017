"""Job defaults and the places a job may write to.

Stored tables live under a *store root*.  It is the session setting
``spark.linepulse.store.dir`` when present, shared by every source folder, so key maps and
histories carry over from one export to the next.  Otherwise it is a folder under the
session's warehouse (``spark.sql.warehouse.dir``) named after the source folder, so ad-hoc
runs over different inputs never overwrite each other.

Lineage is cut with reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir``; only when that is unset (a local session, a test) do we pick a
folder under the store root.
"""

from __future__ import annotations

import re
import secrets

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.operators.surrogate import secret_of_keys

# Standard study period: both ends are yyyyMMdd texts and both are included.
DEFAULT_DEBUT = "20240401"
DEFAULT_FIN = "20240630"

# Called-network codes: own network and the two domestic competitors, in output order.
OWN_NETWORK = "ORA"
NETWORK_COLUMNS = (("ORA", "orange"), ("TIG", "free"), ("EXM", "expresso"))

# Text values of the traffic records that mark outgoing voice calls.
OUTGOING = "SORTANT"
VOICE = "VOIX"

# Secret mixed into key digests so surrogate order reveals nothing about the clear keys.
# Without ``spark.linepulse.key.secret``, a cluster derives the secret of a key map from the keys
# themselves and uses a random one, kept under the store root, for everything else; local
# sessions fall back to a fixed text.
KEY_SECRET_CONF = "spark.linepulse.key.secret"
DEFAULT_KEY_SECRET = "linepulse-default-secret"

STORE_CONF = "spark.linepulse.store.dir"


def key_secret(spark: SparkSession, secret: str | None = None, keys: DataFrame | None = None) -> str:
    """The given or configured secret, or else one that suits the session.

    With ``keys``, the same keys get the same secret in every store.
    """
    if secret is not None:
        return secret
    configured = spark.conf.get(KEY_SECRET_CONF, None)
    if configured is None and not spark.sparkContext.master.startswith("local"):
        return kept_key_secret(spark) if keys is None else secret_of_keys(keys)
    return configured or DEFAULT_KEY_SECRET


def kept_key_secret(spark: SparkSession) -> str:
    """The random secret kept under the store root, made on first use.

    It lies beside the key maps, which hold clear keys and need the same protection.
    """
    path = f"{store_root(spark)}/key_secret"

    def kept() -> str | None:
        try:
            return spark.read.schema("secret string").parquet(path).agg(F.min("secret")).first()[0]
        except AnalysisException:  # not made yet
            return None

    found = kept()
    if found is None:
        spark.createDataFrame([(secrets.token_hex(32),)], "secret string").write.mode("append").parquet(path)
        found = kept()
    return found


def _slug(path: str) -> str:
    return re.sub(r"[^A-Za-z0-9_.-]+", "_", path.rstrip("/")).strip("_") or "default"


def store_root(spark: SparkSession, source_dir: str | None = None) -> str:
    """Folder holding the stored tables of jobs that read ``source_dir``."""
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/linepulse"
    return f"{base}/{_slug(source_dir)}" if source_dir else base


def source_tag(source_dir: str) -> str:
    """A short name for a source folder, usable in run ids and folder names."""
    return _slug(source_dir)


def ensure_checkpoint_dir(spark: SparkSession, fallback_root: str) -> str:
    """Return the reliable checkpoint folder, setting one only if the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or fallback_root.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target

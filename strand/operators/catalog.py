"""The catalog of wide-column tables, replayed from its create and drop requests.

Requests for different table names never interact, so the replay is a per-name
aggregation rather than a sequential loop: the table exists at the end when some valid
create comes after the name's last drop, and the first such create made the current table
(later creates of an existing table change nothing).
"""

from __future__ import annotations

import json
import logging
import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strand.workspace import read_written

log = logging.getLogger(__name__)

CATALOG_COLUMNS = ["table_name", "families", "created_by", "created_at"]


def _order() -> F.Column:
    return F.struct(F.col("requested_at"), F.col("request_id"))


def _valid_create() -> F.Column:
    return (F.col("action") == "create") & (F.coalesce(F.size("families"), F.lit(0)) > 0)


def replay_catalog(requests: DataFrame) -> DataFrame:
    """Final catalog: ``table_name, families, created_by, created_at``.

    ``requests`` has ``request_id, action, table_name, families, requested_at``. A create
    without families is rejected; a family named twice counts once, first-given order kept.
    """
    last_drop = requests.where(F.col("action") == "drop").groupBy("table_name").agg(
        F.max(_order()).alias("_dropped")
    )
    creates = requests.where(_valid_create()).select(
        "table_name", _order().alias("_at"), F.array_distinct("families").alias("families"), "request_id"
    )
    surviving = creates.join(last_drop, "table_name", "left").where(
        F.col("_dropped").isNull() | (F.col("_at") > F.col("_dropped"))
    )
    first = surviving.groupBy("table_name").agg(
        F.min(F.struct("_at", "families", "request_id")).alias("_c")
    )
    return first.select(
        "table_name",
        F.col("_c.families").alias("families"),
        F.col("_c.request_id").alias("created_by"),
        F.col("_c._at.requested_at").alias("created_at"),
    )


def request_outcomes(requests: DataFrame) -> DataFrame:
    """Each request with what it did: ``created``, ``already_exists``, ``rejected_no_families``,
    ``dropped`` or ``drop_missing``.

    Whether the table existed before a request is the kind of the latest earlier request
    that changed or set the state: a valid create means it existed, a drop that it did not.
    """
    state_event = F.when(_valid_create(), F.lit(True)).when(F.col("action") == "drop", F.lit(False))
    w = (
        Window.partitionBy("table_name")
        .orderBy("requested_at", "request_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    existed = F.coalesce(F.last(state_event, ignorenulls=True).over(w), F.lit(False))
    outcome = (
        F.when((F.col("action") == "create") & ~_valid_create(), "rejected_no_families")
        .when(F.col("action") == "create", F.when(existed, "already_exists").otherwise("created"))
        .when(F.col("action") == "drop", F.when(existed, "dropped").otherwise("drop_missing"))
        .otherwise("unknown_action")
    )
    return requests.withColumn("outcome", outcome)


def table_lives(requests: DataFrame) -> DataFrame:
    """Each create that made a table, with the time of the drop that ended it (null if none did):
    ``request_id, table_name, created_at, dropped_at``."""
    changes = request_outcomes(requests).where(F.col("outcome").isin("created", "dropped"))
    w = Window.partitionBy("table_name").orderBy("requested_at", "request_id")
    return changes.withColumn("dropped_at", F.lead("requested_at").over(w)).where("outcome = 'created'").select(
        "request_id", "table_name", F.col("requested_at").alias("created_at"), "dropped_at"
    )


def log_missing_drops(outcomes: DataFrame) -> int:
    """Log (never raise) drops of tables that did not exist; returns how many there were."""
    missing = outcomes.where(F.col("outcome") == "drop_missing")
    n = missing.count()
    for r in missing.select("request_id", "table_name").toLocalIterator():
        log.warning("drop of missing table %r (request %s) changed nothing", r.table_name, r.request_id)
    return n


def declared_families(catalog: DataFrame) -> DataFrame:
    """One row per table and declared family: ``table_name, family``."""
    return catalog.select("table_name", F.explode("families").alias("family"))


FAMILIES_PROPERTY = "strand.families"
STORED_PUT = "row_key STRING, qualifier STRING, value STRING, version BIGINT, seq BIGINT, family STRING"


_PLAIN_NAME = re.compile(r"(?!hex_)[a-z0-9_]+")


def stored_name(name: str) -> str:
    """The name in Spark's catalog of the cell table ``name``.

    Spark's catalog ignores case and takes letters, digits and ``_`` only, while here any text is
    a name of its own. Names that Spark would change are written as the hexadecimal digits of
    their bytes, after ``hex_``.
    """
    return name if _PLAIN_NAME.fullmatch(name) else "hex_" + name.encode().hex()


def _quoted(name: str) -> str:
    return f"`{stored_name(name)}`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_table(spark: SparkSession, name: str, families: list[str], location: str) -> bool:
    """Create the cell table ``name`` in Spark's catalog if it is absent; True when created.

    The table holds puts (``row_key, qualifier, value, version, seq``) stored as Parquet,
    partitioned by ``family``, in a new folder under ``location``, so rows of a dropped table
    of that name never return. Its families (named once each, first-given
    order kept) are a table property. An existing table is left as it is, families
    included. A table needs at least one family.
    """
    if spark.catalog.tableExists(_quoted(name)):
        return False
    _register(spark, name, families, f"{location}/{uuid.uuid4().hex}")
    return True


def _register(spark: SparkSession, name: str, families: list[str], folder: str) -> None:
    fams = list(dict.fromkeys(families))
    if not fams:
        raise ValueError(f"table {name!r} needs at least one column family")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quoted(name)} ({STORED_PUT}) "
        f"USING parquet PARTITIONED BY (family) LOCATION {_literal(folder)} "
        f"TBLPROPERTIES ({_literal(FAMILIES_PROPERTY)} = {_literal(json.dumps(fams))})"
    )


def drop_table(spark: SparkSession, name: str) -> bool:
    """Drop the cell table ``name``; True when dropped. A missing table is logged, not
    raised. The files at the table's location stay, as for any table with a location."""
    if not spark.catalog.tableExists(_quoted(name)):
        log.warning("drop of missing table %r changed nothing", name)
        return False
    spark.sql(f"DROP TABLE {_quoted(name)}")
    return True


def table_families(spark: SparkSession, name: str) -> list[str]:
    """The declared families of the cell table ``name``."""
    props = spark.sql(f"SHOW TBLPROPERTIES {_quoted(name)} ({_literal(FAMILIES_PROPERTY)})").first()
    return json.loads(props["value"])


def append_puts(spark: SparkSession, name: str, puts: DataFrame) -> DataFrame:
    """Append the valid puts (``row_key, family, qualifier, value, version, seq``) to the
    cell table ``name`` and return the refused ones with ``reason``: ``undeclared_family``
    or ``null_value``.

    The families come from the table's property, a handful of names, so the check is a
    column test with no join. Appends never rewrite stored files; readers resolve versions.
    """
    fams = table_families(spark, name)
    reason = F.when(~F.col("family").isin(*fams) | F.col("family").isNull(), "undeclared_family").when(
        F.col("value").isNull(), "null_value"
    )
    checked = puts.withColumn("reason", reason)
    ok = checked.where(F.col("reason").isNull())
    ok.select("row_key", "qualifier", "value", "version", "seq", "family").write.insertInto(_quoted(name))
    return checked.where(F.col("reason").isNotNull())


def replay_requests(spark: SparkSession, requests: DataFrame, puts: DataFrame, location: str, prefix: str = "") -> DataFrame:
    """Carry out create and drop requests in time order on stored tables and report each table's life.

    A new table holds the valid puts written between its create and its drop, by their version
    in epoch ms. Returns ``table_lives`` with ``n_rows`` and ``n_cells``, the distinct rows and
    cells it then held. Stored tables are called ``prefix`` and their name, and leave the
    catalog at the end.

    One job writes the puts of all lives, a folder for each. Spark's driver then only registers
    and drops tables, one request at a time, as it does all statements on the catalog.
    """
    steps = request_outcomes(requests).select(
        "request_id", "action", "table_name", "families", "outcome", F.unix_micros("requested_at").alias("at")
    ).orderBy("at", "request_id").collect()
    changes = [s for s in steps if s["outcome"] in ("created", "dropped")]
    lives, open_lives = [], {}
    for step in changes:
        # The first whole millisecond at or after the request: requests come before puts of their instant.
        at = -(-step["at"] // 1000)
        if step["outcome"] == "created":
            open_lives[step["table_name"]] = [step["request_id"], step["table_name"], step["families"], at, None]
            lives.append(open_lives[step["table_name"]])
        else:
            open_lives.pop(step["table_name"])[4] = at
    # The driver handles every request anyway, so their table is small enough to send to all tasks.
    spans = F.broadcast(spark.createDataFrame(lives, "life BIGINT, table_name STRING, families ARRAY<STRING>, starts BIGINT, ends BIGINT"))
    accepted = puts.where(F.col("value").isNotNull()).join(spans, "table_name").where(
        F.array_contains("families", F.col("family"))
        & (F.col("version") >= F.col("starts")) & (F.col("ends").isNull() | (F.col("version") < F.col("ends")))
    )
    folder = f"{location}/{uuid.uuid4().hex}"
    accepted.select("life", *[c.split()[0] for c in STORED_PUT.split(", ")]).write.partitionBy("life", "family").parquet(folder)

    stored = read_written(spark, folder, f"life BIGINT, {STORED_PUT}")
    rows = stored.groupBy("life", "row_key", "family", "qualifier").count().groupBy("life", "row_key").agg(F.count("*").alias("cells"))
    held = rows.groupBy(F.col("life").alias("request_id")).agg(F.count("*").alias("n_rows"), F.sum("cells").alias("n_cells")).collect()
    filled = {r["request_id"] for r in held}

    standing = set()
    for step in steps:
        name = prefix + step["table_name"]
        if step["outcome"] == "created":
            _register(spark, name, step["families"], f"{folder}/life={step['request_id']}")
            if step["request_id"] in filled:
                spark.catalog.recoverPartitions(_quoted(name))
            standing.add(name)
        elif step["action"] == "drop":
            drop_table(spark, name)
            standing.discard(name)
    for name in standing:
        drop_table(spark, name)

    none = F.lit(0).cast("long")
    counts = spark.createDataFrame(held, "request_id BIGINT, n_rows BIGINT, n_cells BIGINT")
    return table_lives(requests).join(counts, "request_id", "left").withColumns(
        {c: F.coalesce(c, none) for c in ("n_rows", "n_cells")})

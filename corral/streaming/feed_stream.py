"""Streaming jobs over arriving outcome-feed files.

Sources are parquet files of feed lines landing in a folder (or one file); they
are read in arrival order, ``max_files_per_trigger`` files per micro-batch.
Every job takes the streaming DataFrame and its own output and checkpoint
locations, and returns the started ``StreamingQuery`` objects; ``run_to_end``
waits for an ``availableNow`` run to finish. Results are read back with the
``*_result`` / ``*_snapshot`` helpers.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from corral.functions.tokens import null_tokens
from corral.operators.dedup import preference_struct
from corral.plans.cleaning import CLEAN_ROWS_SQL_CTES, NO_OUTCOME, clean_outcomes, sql_null_token_value
from corral.plans.registry import ATTRIBUTES, UPSERT_ANIMAL_REGISTRY_SQL, merge_registry
from corral.plans.reports import ANIMALS_BY_TYPE_SQL
from corral.plans.stays import STAYS_SQL_CTES, clean_intakes
from corral.plans.warehouse import FACT_REQUIRED, SURVIVOR_PREFS
from corral.session import file_system
from corral.sources.schemas import TABLE_TYPES
from corral.streaming import state_functions

cloudpickle.register_pickle_by_value(state_functions)

FIRST_SEEN = "animal_id string, first_received_at timestamp_ntz, first_batch_id long, line_count long"

# Days after the end of an outcome date until its daily count is closed.
CLOSE_AFTER_DAYS = 30

# Animals are dealt to this many groups, each with one state, since a call for every animal would
# take longer than all else. A stream keeps the number it was started with.
ALERT_GROUPS = 1 << 14


def _is_file(spark: SparkSession, path: str) -> bool:
    """Ask the file system that holds the path, which need not be a local one."""
    system, place = file_system(spark, path)
    return system.exists(place) and system.getFileStatus(place).isFile()


def read_feed_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema=None
) -> DataFrame:
    """Stream the feed files at ``path`` (a landing folder, a glob, or one file)."""
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        # A file stream source lists a folder or a glob; a one-file glob streams just that file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` runs to finish and re-raise any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --- cleaned lines --------------------------------------------------------------------------

def stream_clean_outcomes(feed: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every arriving line, cleaned, to the staged table at ``sink`` exactly once.

    The file sink records each committed micro-batch in its own log, so a batch
    replayed after a restart is not written twice.
    """
    clean = clean_outcomes(feed, keep=("batch_id", "received_at"))
    return _start(clean.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint, available_now)


# --- daily counts closed 30 days after the day ----------------------------------------------

def _daily_lines(feed: DataFrame) -> DataFrame:
    """Dated lines with their arrival and the moment their day closes, midnight starting day d + 31."""
    lines = clean_outcomes(feed, keep=("received_at",)).where(F.col("outcome_date").isNotNull())
    close_at = F.date_add("outcome_date", CLOSE_AFTER_DAYS + 1).cast("timestamp_ntz")
    return lines.select("outcome_date", F.col("received_at").cast("timestamp_ntz").alias("received_at"), close_at.alias("close_at"))


def stream_daily_outcomes(
    feed: DataFrame, result_path: str, late_path: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Daily on-time counts, each day closed 30 days after it ends; late lines set aside in a side table.

    A line is late if it arrived when its day was closed, by its own two dates, so files may be
    read in any order. Late lines are appended to ``late_path``. Each micro-batch adds the days it
    touched, as they now stand, to ``result_path``; ``daily_outcomes`` reads that table.
    """
    lines = _daily_lines(feed)
    late = lines.where(F.col("received_at") >= F.col("close_at")).select("outcome_date", "received_at")
    late_q = _start(
        late.writeStream.format("parquet").option("path", late_path).outputMode("append"),
        f"{checkpoint}/late", available_now,
    )
    on_time = F.count(F.when(F.col("received_at") < F.col("close_at"), 1))
    days = lines.groupBy("outcome_date", "close_at").agg(on_time.alias("outcome_count"), F.max("received_at").alias("last_arrival"))

    counts = _start(days.drop("close_at").writeStream.outputMode("update").foreachBatch(_add_changes(result_path)), f"{checkpoint}/on_time", available_now)
    return [late_q, counts]


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or no rows if nothing was ever written there; other failures are the caller's to see."""
    system, place = file_system(spark, path)
    return spark.read.schema(schema).parquet(path) if system.exists(place) else spark.createDataFrame([], schema)


def daily_outcomes(spark: SparkSession, result_path: str) -> DataFrame:
    """On-time lines per outcome date; ``closed`` once any line has arrived 30 days after the day's end."""
    days = latest_state(spark, result_path, "outcome_date date, outcome_count long, last_arrival timestamp_ntz", "outcome_date")
    latest = F.max("last_arrival").over(Window.partitionBy())  # over one row for each day
    closed = latest >= F.date_add("outcome_date", CLOSE_AFTER_DAYS + 1).cast("timestamp_ntz")
    return days.select("outcome_date", "outcome_count", closed.alias("closed")).where("outcome_count > 0")


def daily_outcomes_snapshot(spark: SparkSession, result_path: str, late_path: str) -> DataFrame:
    """Per outcome date: on-time lines of closed and open days, and late lines (from the side table)."""
    on_time = daily_outcomes(spark, result_path).drop("closed")
    late = _read_or_empty(spark, late_path, "outcome_date date, received_at timestamp_ntz")
    late_counts = late.groupBy("outcome_date").agg(F.count(F.lit(1)).alias("late_count"))
    return on_time.join(late_counts, "outcome_date", "full_outer").fillna(0, ["outcome_count", "late_count"])


# --- per-animal state -----------------------------------------------------------------------

def stream_first_seen_animals(feed: DataFrame, result_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """First arrival (time, then smallest file) and line count per animal id, kept current.

    The per-animal aggregate lives in the state store and is combined on the map side within
    each micro-batch. The animals of a batch are added to ``result_path`` as they now stand;
    ``latest_state`` reads the table.
    """
    lines = feed.select(null_tokens("animal_id").alias("animal_id"), "batch_id", "received_at").where(F.col("animal_id").isNotNull())
    per_animal = lines.groupBy("animal_id").agg(
        F.min(F.struct("received_at", "batch_id")).alias("first"), F.count(F.lit(1)).alias("line_count")
    ).select(
        "animal_id", F.col("first.received_at").alias("first_received_at"),
        F.col("first.batch_id").alias("first_batch_id"), "line_count",
    )
    return _start(per_animal.writeStream.outputMode("update").foreachBatch(_add_changes(result_path)), checkpoint, available_now)


def _add_changes(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        # A micro-batch repeated after a restart adds the same rows again, which changes nothing for a reader.
        batch.withColumn("micro_batch", F.lit(epoch_id).cast("long")).write.mode("append").parquet(path)

    return write


def latest_state(spark: SparkSession, path: str, schema: str, key: str = "animal_id") -> DataFrame:
    """The last row added for each key to a table of changes, with the columns of ``schema``."""
    changes = _read_or_empty(spark, path, f"{schema}, micro_batch long")
    columns = [c for c in changes.columns if c != "micro_batch"]
    last = changes.groupBy(key).agg(F.max_by(F.struct(*columns), "micro_batch").alias("last"))
    return last.select("last.*")


# --- animals in care --------------------------------------------------------------------------

def stream_animals_in_care(
    intake_feed: DataFrame, outcome_feed: DataFrame, result_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the list of animals now in the shelter current while intake and outcome lines arrive.

    Both streams feed one state per animal: its latest intake and its latest outcome. These do
    not depend on the order of arrival, so an outcome that comes before its intake still ends
    the stay, and no line is too late. Each micro-batch adds only the animals it touched to
    ``result_path``; ``animals_in_care`` reads the list.
    """
    came = clean_intakes(intake_feed)
    # Its minimum is the latest intake, with the smallest type of that day, NULL last.
    intake = F.struct(
        (-F.unix_date("intake_date")).alias("day"), F.col("intake_type").isNull().alias("no_type"), F.col("intake_type").alias("type")
    )
    came = came.select("animal_id", F.when(F.col("intake_date").isNotNull(), intake).alias("intake"), F.lit(None).cast("date").alias("outcome_date"))
    left = clean_outcomes(outcome_feed).select("animal_id", F.lit(None).cast(came.schema["intake"].dataType).alias("intake"), "outcome_date")
    per_animal = (
        came.unionByName(left)
        .where("animal_id IS NOT NULL AND (intake IS NOT NULL OR outcome_date IS NOT NULL)")
        .groupBy("animal_id")
        .agg(F.min("intake").alias("intake"), F.max("outcome_date").alias("last_outcome"))
        .select("animal_id", F.date_from_unix_date(-F.col("intake.day")).alias("intake_date"), F.col("intake.type").alias("intake_type"), "last_outcome")
    )
    return _start(per_animal.writeStream.outputMode("update").foreachBatch(_add_changes(result_path)), checkpoint, available_now)


def animals_in_care(spark: SparkSession, result_path: str) -> DataFrame:
    """Animals whose latest intake is later than all their outcomes, as of the last micro-batch."""
    state = latest_state(spark, result_path, "animal_id string, intake_date date, intake_type string, last_outcome date")
    here = F.col("last_outcome").isNull() | (F.col("intake_date") > F.col("last_outcome"))
    return state.where(F.col("intake_date").isNotNull() & here).drop("last_outcome")


def _survivor_struct():
    """Struct whose minimum is an animal's surviving row: latest date, then attributes ascending."""
    return preference_struct(SURVIVOR_PREFS, ("name", "birth_date", "animal_type", "breed", "color"))


def stream_type_counts(feed: DataFrame, result_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Distinct animals with a real outcome per surviving animal type, kept current.

    Per animal the state holds the preference-ordered best row and whether any of
    its lines is a counted fact. Each micro-batch adds the animals it touched to
    ``result_path``; ``type_counts`` reads the report from there.
    """
    clean = clean_outcomes(feed).where(F.col("animal_id").isNotNull())
    fact = F.lit(True)
    for c in FACT_REQUIRED:
        fact = fact & F.col(c).isNotNull()
    counted = (fact & (F.col("outcome_type") != NO_OUTCOME)).cast("int")
    per_animal = clean.groupBy("animal_id").agg(
        F.min(_survivor_struct()).alias("best"), F.max(counted).alias("counted")
    )

    animals = per_animal.select("animal_id", F.col("best.animal_type").alias("animal_type"), "counted")
    return _start(animals.writeStream.outputMode("update").foreachBatch(_add_changes(result_path)), checkpoint, available_now)


def type_counts(spark: SparkSession, result_path: str) -> DataFrame:
    """Animals with a real outcome per type, as of the last micro-batch."""
    animals = latest_state(spark, result_path, "animal_id string, animal_type string, counted int")
    return animals.where("counted = 1").groupBy("animal_type").agg(F.count("animal_type").alias("animal_count"))


def stream_upsert_registry(feed: DataFrame, result_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the attributes that the registry takes from the feed current as lines arrive.

    The state store keeps each animal's surviving attributes and latest arrival. Each micro-batch
    adds the animals it touched to ``result_path``; ``streamed_registry`` merges them into a registry.
    """
    clean = clean_outcomes(feed, keep=("received_at",)).where(F.col("animal_id").isNotNull())
    per_animal = clean.groupBy("animal_id").agg(
        F.min(_survivor_struct()).alias("best"), F.max("received_at").alias("updated_at")
    )
    animals = per_animal.select("animal_id", *[f"best.{c}" for c in ATTRIBUTES], "updated_at")
    return _start(animals.writeStream.outputMode("update").foreachBatch(_add_changes(result_path)), checkpoint, available_now)


def streamed_registry(registry: DataFrame, result_path: str) -> DataFrame:
    """The registry merged with every animal seen so far, by the same rule as the batch merge."""
    return merge_registry(registry, latest_state(registry.sparkSession, result_path, TABLE_TYPES["animal_registry"]))


# --- alerts ---------------------------------------------------------------------------------

def stream_repeat_alerts(feed: DataFrame, alerts_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """One alert per animal at the arrival of its second counting line (a real-outcome fact row)."""
    clean = clean_outcomes(feed, keep=("received_at",))
    counting = F.col("outcome_type") != NO_OUTCOME
    for c in FACT_REQUIRED:
        counting = counting & F.col(c).isNotNull()
    lines = clean.where(counting).select("animal_id", "received_at")
    # An animal with many lines, such as the placeholder id, sends two of each batch to its state.
    lines = lines.mapInPandas(state_functions.first_two_per_animal, "animal_id string, received_at timestamp_ntz")
    lines = lines.withColumn("animals", F.pmod(F.xxhash64("animal_id"), F.lit(ALERT_GROUPS)))
    alerts = lines.groupBy("animals").applyInPandasWithState(
        state_functions.second_counting_lines, "animal_id string, alert_received_at timestamp_ntz", "seen string",
        "append", GroupStateTimeout.NoTimeout,
    )
    return _start(alerts.writeStream.format("parquet").option("path", alerts_path).outputMode("append"), checkpoint, available_now)


# --- What each stream's final result equals, in DuckDB SQL over the whole feed. --------------

STREAM_CLEAN_OUTCOMES_SQL = f"WITH {CLEAN_ROWS_SQL_CTES}\nSELECT * FROM clean_rows"

STREAM_DAILY_OUTCOMES_SQL = f"""WITH {CLEAN_ROWS_SQL_CTES}
SELECT outcome_date,
       count(*) FILTER (WHERE received_at < CAST(outcome_date + INTERVAL {CLOSE_AFTER_DAYS + 1} DAY AS TIMESTAMP)) AS outcome_count,
       count(*) FILTER (WHERE received_at >= CAST(outcome_date + INTERVAL {CLOSE_AFTER_DAYS + 1} DAY AS TIMESTAMP)) AS late_count
FROM clean_rows WHERE outcome_date IS NOT NULL GROUP BY outcome_date"""

STREAM_FIRST_SEEN_ANIMALS_SQL = f"""
WITH l AS (SELECT {sql_null_token_value('animal_id')} AS animal_id, batch_id, received_at FROM outcome_feed)
SELECT animal_id, min(received_at) AS first_received_at,
       arg_min(batch_id, (received_at, batch_id)) AS first_batch_id, count(*) AS line_count
FROM l WHERE animal_id IS NOT NULL GROUP BY animal_id"""

STREAM_REPEAT_ALERTS_SQL = f"""WITH {CLEAN_ROWS_SQL_CTES},
c AS (SELECT animal_id, received_at, row_number() OVER (PARTITION BY animal_id ORDER BY received_at) AS k
      FROM clean_rows
      WHERE outcome_type <> '-' AND animal_id IS NOT NULL AND outcome_date IS NOT NULL
        AND animal_type IS NOT NULL AND age_years IS NOT NULL)
SELECT animal_id, received_at AS alert_received_at FROM c WHERE k = 2"""

STREAM_ANIMALS_IN_CARE_SQL = f"""WITH {STAYS_SQL_CTES}
SELECT animal_id, intake_date, intake_type FROM stays WHERE outcome_date IS NULL AND next_intake_date IS NULL"""

STREAM_TYPE_COUNTS_SQL = ANIMALS_BY_TYPE_SQL
STREAM_UPSERT_REGISTRY_SQL = UPSERT_ANIMAL_REGISTRY_SQL

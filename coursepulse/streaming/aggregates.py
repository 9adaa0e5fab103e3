"""Continuously maintained aggregates over arriving click and submission files.

Each job reads its table as a file stream with the declared schema. A micro-batch is
reduced to sums per key, which are appended under the batch's number and added up when the
table is read. So a batch costs what it holds, and no history is kept in memory.
Distinct counts stay exact because their values are part of the key: clicks are summed per
enrolment and site, say, and the sites of an enrolment are its rows. Days are kept as bits, 64 to
a number. Late rows always count.

Progress lives in checkpoint folders, so a stopped job resumes where it was. A
batch replayed after a failure replaces its own rows, so a
restart neither loses nor double counts any.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.functions import day_block, day_flag, flagged_days
from coursepulse.schemas import ASSESSMENTS, K, STUDENT_ASSESSMENT, STUDENT_VLE, VLE_CLICKSTREAM
from coursepulse.sources.tables import read_table
from coursepulse.streaming.batches import BatchTable, sums_by


def stream_path(base: str, name: str) -> str:
    """Glob matching ``<name>.parquet``, whether it is one file or a folder of files."""
    return f"{base.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


@dataclass
class StreamPart:
    """One streaming query: its source, the sums it keeps for each key, and where it keeps progress and output."""
    name: str
    source: DataFrame
    folder: str
    keys: list[str]
    sums: list[Column]
    flags: tuple[str, ...] = ()  # those of the sums whose bits are joined instead

    def sink(self) -> BatchTable:
        return BatchTable(f"{self.folder}/{self.name}", self.reduced(self.source).schema, sums_by(self.keys, self.flags))

    def reduced(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*self.sums)

    def start(self, available_now: bool = True, trigger_seconds: int | None = None):
        sink = self.sink()
        writer = (self.source.writeStream
                  .option("checkpointLocation", f"{self.folder}/{self.name}/checkpoint")
                  .foreachBatch(lambda rows, batch: sink.write(self.reduced(rows), batch)))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif trigger_seconds:
            writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
        return writer.start()

    def result(self, spark: SparkSession) -> DataFrame:
        """One row per key with the sums of all batches so far."""
        return self.sink().rows(spark).drop("batch")


def run_until_caught_up(parts: list[StreamPart]) -> None:
    """Process everything that has arrived, then stop (restartable at any time)."""
    queries = [p.start(available_now=True) for p in parts]
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


# --- jobs -------------------------------------------------------------------------------

def activity_parts(clicks: DataFrame, folder: str) -> list[StreamPart]:
    return [StreamPart("sites", clicks, folder, [*K, "id_site"],
                       [F.sum("sum_click").cast("bigint").alias("clicks"), F.count(F.lit(1)).alias("records")])]


def activity_result(spark: SparkSession, parts: list[StreamPart]) -> DataFrame:
    return parts[0].result(spark).groupBy(*K).agg(
        F.sum("clicks").cast("bigint").alias("vle_total_clics"),
        F.sum("records").cast("bigint").alias("vle_interacciones"),
        F.count("id_site").alias("vle_sitios"))


def stream_activity_agg(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Per-enrolment clicks, records and distinct sites, maintained as files arrive."""
    from coursepulse.session import scratch_path
    folder = folder or scratch_path(spark, "stream-activity")
    parts = activity_parts(read_stream(spark, stream_path(base, "student_vle"), STUDENT_VLE),
                           folder)
    run_until_caught_up(parts)
    return activity_result(spark, parts)


DAY = ["code_module", "code_presentation", "date_interaction"]


def daily_parts(clicks: DataFrame, folder: str) -> list[StreamPart]:
    """A row with the totals of each day, and one with the active days of each enrolment and block of days.

    So neither a task nor a batch holds a row for each student and day.
    """
    no_day, none = F.lit(None).cast("int"), F.lit(None).cast("bigint")
    total = F.struct(F.col("date_interaction"), none.alias("id_student"), no_day.alias("block"), F.lit(1).alias("record"),
                     F.col("sum_click").cast("bigint").alias("click"), none.alias("day"))
    active = F.struct(no_day.alias("date_interaction"), F.col("id_student"), day_block("date_interaction").alias("block"), F.lit(0).alias("record"),
                      none.alias("click"), F.coalesce(day_flag("date_interaction"), F.lit(1)).alias("day"))
    rows = clicks.select(*DAY[:2], F.inline(F.array(total, active)))
    return [StreamPart("students", rows, folder, [*DAY, "id_student", "block"],
                       [F.sum("record").alias("records"), F.sum("click").alias("clicks"),
                        F.bit_or("day").alias("days")], ("days",))]


def daily_result(spark: SparkSession, parts: list[StreamPart]) -> DataFrame:
    is_active = F.col("id_student").isNotNull()
    days = F.when(is_active, flagged_days(F.col("block"), F.col("days"))).otherwise(F.array("date_interaction"))
    rows = parts[0].result(spark).where(is_active | (F.col("records") > 0))
    return rows.select(*DAY[:2], F.explode(days).alias("date_interaction"), "records", "clicks", is_active.cast("int").alias("student")).groupBy(*DAY).agg(
        F.sum("records").cast("bigint").alias("n_records"),
        F.sum("clicks").cast("bigint").alias("total_clicks"),
        F.sum("student").alias("n_students"))


def stream_daily_clicks(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Clicks per course presentation and day, late rows included."""
    from coursepulse.session import scratch_path
    folder = folder or scratch_path(spark, "stream-daily")
    parts = daily_parts(read_stream(spark, stream_path(base, "student_vle"), STUDENT_VLE), folder)
    run_until_caught_up(parts)
    return daily_result(spark, parts)


def assessment_parts(submissions: DataFrame, assessments: DataFrame, folder: str) -> list[StreamPart]:
    catalogue = assessments.select("id_assessment", "code_module", "code_presentation")
    joined = submissions.join(catalogue, "id_assessment", "inner")
    return [StreamPart("scores", joined, folder, K, [
        F.sum(F.col("score").cast("double")).alias("score_sum"), F.count("score").alias("n_scores"),
        F.count(F.lit(1)).alias("n_evaluaciones"), F.sum(F.col("is_banked").cast("bigint")).alias("n_banked")])]


def stream_assessment_agg(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Per-enrolment mean score and counts, joined to the fixed assessment catalogue.

    The catalogue is a fixed table; its size decides how the planner joins it.
    """
    from coursepulse.session import scratch_path
    folder = folder or scratch_path(spark, "stream-assessment")
    parts = assessment_parts(
        read_stream(spark, stream_path(base, "student_assessment"), STUDENT_ASSESSMENT),
        read_table(spark, base, "assessments", ASSESSMENTS), folder)
    run_until_caught_up(parts)
    return parts[0].result(spark).select(
        *K, F.try_divide("score_sum", "n_scores").alias("score_medio"), "n_evaluaciones", "n_banked")


def research_parts(clicks: DataFrame, folder: str) -> list[StreamPart]:
    known = clicks.where(F.col("guid_student_id").isNotNull())
    return [StreamPart("sites", known, folder, ["guid_student_id", "guid_site_id"],
                       [F.sum("sum_clics").cast("bigint").alias("clicks"), F.count("sum_clics").alias("sessions")])]


def stream_research_clicks(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Per-student research click aggregates, maintained as click files arrive."""
    from coursepulse.session import scratch_path
    folder = folder or scratch_path(spark, "stream-research")
    parts = research_parts(
        read_stream(spark, stream_path(base, "vle_clickstream"), VLE_CLICKSTREAM), folder)
    run_until_caught_up(parts)
    return parts[0].result(spark).groupBy("guid_student_id").agg(
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("vle_total_clics"),
        F.sum("sessions").cast("bigint").alias("vle_sesiones"),
        F.count("guid_site_id").alias("vle_sitios"))

"""Jobs that process archived text files."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from gaugeline.functions import measures as M
from gaugeline.functions.parsing import is_reading_line, parse_reading_fields
from gaugeline.operators import routing
from gaugeline.operators.ingest import (
    READING_FIELDS,
    parse_line_readings,
    parse_readings,
)
from gaugeline.operators.routing import StructMapping, unchanged
from gaugeline.operators.scan import PrefixScan
from gaugeline.operators.words import word_count
from gaugeline.plans.lookups import join_lookup
from gaugeline.plans.sizing import materialize, reusable
from gaugeline.sources.lines import LineSource, read_lines, stream_lines
from gaugeline.sources.sinks import QUARANTINE_LABEL, label_path, write_labelled
from gaugeline.streaming.batches import Batch, run_batches
from gaugeline.streaming.ordered import scan_incremental
from gaugeline.streaming.runner import AVAILABLE_NOW, RunOptions, append_stream

# Maps each output label to the tags it selects.
ROUTES = {
    "red&black": ["red", "black"],
    "red&blue": ["red", "blue"],
    "black": ["black"],
    "red": ["red"],
}


def count_words(spark: SparkSession, source: str, output: str) -> None:
    """Count the occurrences of each word in a directory of text files."""
    word_count(read_lines(spark, source)).write.parquet(output)


def copy_files(
    spark: SparkSession, source: str, output: str, options: RunOptions = AVAILABLE_NOW
) -> None:
    """Stream raw lines from a directory of text files to the output labelled ``source``."""
    lines = stream_lines(spark, "text", {"path": source})
    append_stream(lines.withColumn("label", lit("source")), output, options, "label")


def ingest_files(
    spark: SparkSession,
    source: str,
    output: str,
    mapping: StructMapping = unchanged,
    strict: bool = False,
) -> None:
    """Parse sensor text files into typed readings, keeping a raw copy and the invalid lines.

    All raw lines are written under the label ``source``. Each valid reading is transformed by
    ``mapping`` and written under ``map`` with its raw line. Invalid lines are quarantined, or fail
    the job if ``strict`` is set.
    """
    lines = read_lines(spark, source)
    readings = parse_readings(lines, "fail" if strict else "drop")
    outputs = {
        "source": lines,
        "map": routing.map_fields(readings, READING_FIELDS, mapping, "line"),
    }
    if not strict:
        outputs[QUARANTINE_LABEL] = lines.filter(~is_reading_line("line"))
    write_labelled(outputs, output)


def extract_temperatures(spark: SparkSession, source: str, output: str) -> None:
    """Extract sensor id and temperature from text files to the output labelled ``collector``.

    The raw lines are written under ``source``.
    """
    lines = read_lines(spark, source)
    temperatures = routing.flat_project(
        parse_readings(lines), array(struct("sensor_id", "temperature"))
    )
    write_labelled({"source": lines, "collector": temperatures}, output)


def route_readings(
    spark: SparkSession, source: str, output: str, watched: str = "sensor_1"
) -> None:
    """Tag readings from text files and route them by tag to four outputs in a single pass."""
    readings = parse_readings(read_lines(spark, source)).select(*READING_FIELDS)
    routed = routing.route(routing.tag_watched_sensor(readings, watched), ROUTES)
    routed.write.parquet(output, partitionBy="label")


def split_and_merge(
    spark: SparkSession,
    source: str,
    output: str,
    map_red: StructMapping = unchanged,
    map_black: StructMapping = unchanged,
    watched: str = "sensor_1",
) -> None:
    """Split readings into red and black branches, apply a separate mapping to each, and merge them.

    Both mappings must return the same struct type. The branches are computed in a single pass over the files.
    """
    tagged = routing.tag_watched_sensor(
        parse_readings(read_lines(spark, source)), watched
    )
    is_red = array_contains("tags", "red")
    merged = routing.map_fields(
        tagged.withColumn("branch", when(is_red, "red").otherwise("black")),
        READING_FIELDS,
        lambda reading: when(is_red, map_red(reading)).otherwise(map_black(reading)),
        keep="branch",
    )
    merged.write.parquet(output)


def running_totals(
    spark: SparkSession,
    source: LineSource,
    output: str,
    options: RunOptions = AVAILABLE_NOW,
) -> None:
    """Stream readings to the ``keyBy`` output and their per-sensor running totals to ``sum``."""
    measures = {"first_ts": M.earliest("ts"), "total": M.total("temperature")}

    def process_batch(batch: Batch) -> None:
        batch.append(batch.held_rows, label_path(output, "keyBy"))
        totals = scan_incremental(
            batch, PrefixScan("sensor_id", "seq", so_far=measures), from_results=True
        )
        batch.append(
            totals.select("seq", "sensor_id", *measures), label_path(output, "sum")
        )

    run_batches(
        parse_line_readings(source.stream(spark)), process_batch, output, options
    )


def running_maxima(
    spark: SparkSession,
    source: LineSource,
    output: str,
    options: RunOptions = AVAILABLE_NOW,
) -> None:
    """For each streamed reading, append its sensor's running ``max`` and hottest reading so far (``maxBy``).

    ``n`` is the sensor's running count of readings. ``max`` rows use the ``ts`` of its first reading.
    """
    measures = {
        "n": M.count(),
        "first_ts": M.earliest("ts"),
        "hottest": M.max_by_measure("temperature", "seq", "ts"),
    }

    def process_batch(batch: Batch) -> None:
        maxima = scan_incremental(
            batch, PrefixScan("sensor_id", "seq", so_far=measures)
        )
        maxima = batch.hold(
            maxima.select(
                "sensor_id", "n", "first_ts", "hottest.ts", "hottest.temperature"
            )
        )
        for label, ts_col in (("max", "first_ts"), ("maxBy", "ts")):
            output_df = maxima.select(
                "sensor_id", "n", col(ts_col).alias("ts"), "temperature"
            )
            batch.append(output_df, label_path(output, label))

    run_batches(
        parse_line_readings(source.stream(spark)), process_batch, output, options
    )


def roll_up(spark: SparkSession, source: LineSource, output: str) -> None:
    """Write each sensor's running ``sum``, running ``max`` and hottest reading so far (``maxBy``).

    ``sum`` and ``max`` rows use the ``ts`` of the sensor's first reading. All three are computed in one scan.
    """
    measures = {
        "first_ts": M.earliest("ts"),
        "total": M.total("temperature"),
        "hottest": M.max_by_measure("temperature", "seq", "ts"),
    }
    aggregates = PrefixScan("sensor_id", "seq", so_far=measures).apply(
        reusable(parse_line_readings(source.read(spark)))
    )
    unpivoted = aggregates.selectExpr(
        "seq",
        "sensor_id",
        """stack(3, 'sum', first_ts, total,
                    'max', first_ts, hottest.temperature,
                    'maxBy', hottest.ts, hottest.temperature) AS (label, ts, temperature)""",
    )
    unpivoted.write.parquet(output, partitionBy="label")


def load_valid_files(spark: SparkSession, source: LineSource, output: str) -> None:
    """Load files in which every line parses, and quarantine all lines of the remaining files.

    The outputs are labelled ``readings``, ``quarantine`` and ``report`` (one row per file).
    """
    lines = source.read(spark).select("seq", "file_name", "line")
    is_invalid = col("_invalid")
    file_stats = materialize(
        lines.withColumn("_invalid", ~is_reading_line("line"))
        .groupBy("file_name")
        .agg(
            count_if(is_invalid).alias("n_invalid"),
            F.min(when(is_invalid, col("seq"))).alias("_first_invalid"),
        )
    )
    lines_with_stats = join_lookup(lines, file_stats, "file_name")
    is_valid_file = col("n_invalid") == 0
    report = lines_with_stats.groupBy("file_name", "n_invalid").agg(
        count("*").alias("n_lines"),
        expr("nullif(count_if(seq <= _first_invalid), 0) AS first_invalid_line"),
    )
    readings = lines_with_stats.filter(is_valid_file).withColumns(
        parse_reading_fields("line")
    )
    outputs = {
        "readings": readings.select("seq", "file_name", *READING_FIELDS),
        QUARANTINE_LABEL: lines_with_stats.filter(~is_valid_file).select(
            *lines.columns
        ),
        "report": report.withColumn("accepted", is_valid_file),
    }
    write_labelled(outputs, output)

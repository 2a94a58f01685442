"""Reading transaction events from a message topic.

The scoring logic meets every transport at the same frame: records with
a binary ``value`` holding one JSON event and a broker ``timestamp``.  A
live deployment reads Kafka; archives of topic records stored as Parquet
(the same envelope columns) can be read in batch or as a file stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import MAX_OFFSETS_PER_TRIGGER, RAW_TOPIC
from .schemas import ENVELOPE_SCHEMA, EVENT_FIELDS, EVENT_SCHEMA


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = RAW_TOPIC,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = MAX_OFFSETS_PER_TRIGGER,
    fail_on_data_loss: bool = False,
    extra_options: dict | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic (needs the spark-sql-kafka package).

    Defaults follow the scoring service: start at the latest offsets (a
    first start skips the backlog; a restart resumes from its checkpoint),
    at most 1,000 offsets per micro-batch, and tolerate lost offsets.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", str(fail_on_data_loss).lower()))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def archive_stream(
    spark: SparkSession,
    folder: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read Parquet topic records as a file stream.

    ``glob`` is a pattern for names of files anywhere below ``folder``, or the
    plain name of a table in it, which is one file or a folder of part files.
    Files are taken oldest first, all that are there or
    ``max_files_per_trigger`` per micro-batch, however old they are; a
    restart with the same checkpoint skips files already processed.
    """
    reader = (spark.readStream.schema(ENVELOPE_SCHEMA)
              .option("recursiveFileLookup", "true")
              .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if any(c in glob for c in "*?[{"):
        return reader.option("pathGlobFilter", glob).parquet(folder)
    # A stream takes a single file only by a pattern, so the name becomes one that nothing else fits.
    return reader.parquet(f"{folder.rstrip('/')}/{glob[:-1]}[{glob[-1]}]")


def decode_events(records: DataFrame, keep=("kafka_timestamp",)) -> DataFrame:
    """Decode each record's JSON value into the 20 declared event fields.

    Works on batch and streaming frames alike.  A field that is absent,
    null or of the wrong kind decodes to null (a quoted number for a number
    field, a fraction for an int field); a number in a text field keeps its
    text; NaN stays NaN; unknown fields are ignored; a value that is not one
    JSON object gives all-null fields.  Text is kept exactly as sent.

    ``keep`` lists envelope columns to carry along; ``kafka_timestamp`` is
    the record's broker time.  Other names in ``keep`` pass through as is.
    """
    carried = {
        "kafka_timestamp": F.col("timestamp"),
        "partition": F.col("partition"),
        "offset": F.col("offset"),
        "key": F.col("key"),
    }
    text = F.col("value").cast("string")
    return (records.select(decoded_once(text).alias("decoded"), *[carried.get(c, F.col(c)).alias(c) for c in keep])
            .select(*event_fields("decoded"), *keep))


def parse_object(text: Column, schema: T.DataType) -> Column:
    """The text parsed as exactly one JSON object, else null or an object of nulls.

    The JSON reader stops after the first value of a text.  Where the first
    closing brace is the last character, nothing can follow that value.  Other
    texts have to prove it as an element of an array, before an element that
    names the text's hash: whatever a text adds after its object, or closes or
    leaves open, the array no longer consists of these two.
    """
    mark = F.xxhash64(text).cast("string")
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(',{"transaction_id":'), mark, F.lit("}]")), T.ArrayType(schema))
    alone = (F.size(pair) == 2) & (pair[1]["transaction_id"] == mark)
    ends_at_first_brace = F.octet_length(F.substring_index(text, "}", 1)) + 1 == F.octet_length(text)
    return F.when(ends_at_first_brace, F.from_json(text, schema)).when(alone, pair[0])


def decoded_once(text: Column) -> Column:
    """The parsed event and its text, produced by a generator so the text is parsed once per record.

    Filters on decoded fields cannot be pushed below a generator; without
    it, the optimizer inlines the parse into each pushed-down predicate and
    every referenced field costs another parse of the whole text.  The
    one-element array keeps exactly one row per record, null struct included.
    """
    return F.explode(F.array(F.struct(parse_object(text, EVENT_SCHEMA).alias("event"), text.alias("text"))))


def event_fields(decoded: str) -> list[Column]:
    """The 20 event fields of a column made by ``decoded_once``, each null if its value is of the wrong kind.

    The JSON reader gives text for a boolean, an object or an array in a text
    field, and a number for a quoted "NaN" or "Infinity".  Only for values that
    look like these does the original text tell whether the value was quoted.
    """
    fields = []
    for field in EVENT_SCHEMA:
        value = F.col(decoded)["event"][field.name]
        quoted = F.regexp_like(F.col(decoded)["text"], F.lit(rf'"{field.name}"\s*:\s*"'))
        if isinstance(field.dataType, T.StringType):
            unlike_text = value.isin("true", "false") | value.startswith("{") | value.startswith("[")
            value = F.when(unlike_text & ~quoted, None).otherwise(value)
        elif isinstance(field.dataType, T.DoubleType):
            not_finite = F.isnan(value) | (F.abs(value) == float("inf"))
            value = F.when(not_finite & quoted, None).otherwise(value)
        fields.append(value.alias(field.name))
    return fields


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object."""
    return F.coalesce(parse_object(text, T.MapType(T.StringType(), T.StringType())).isNotNull(), F.lit(False))


def all_fields_null(fields=EVENT_FIELDS) -> Column:
    """True when every decoded event field is null."""
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.col(f).isNull()
    return cond


def record_class(value_col: str = "value", decoded: bool = False) -> Column:
    """Classify a raw record: 'empty_value', 'not_json' or null (one JSON object).

    ``empty_value`` is a null or zero-byte value; ``not_json`` a value that
    is not one JSON object.  Other records return null and are classed
    further by whether their numeric inputs decode.

    With ``decoded`` the event fields are already columns: a record with any
    non-null field was an object, so the object check (a second parse) runs
    only for the rare records whose fields all decoded to null.
    """
    v = F.col(value_col)
    not_object = ~is_json_object(v.cast("string"))
    if decoded:
        not_object = all_fields_null() & not_object
    return (F.when(v.isNull() | (F.octet_length(v) == 0), F.lit("empty_value"))
            .when(not_object, F.lit("not_json")))

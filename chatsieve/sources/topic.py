"""Message topics: reading, decoding, encoding and writing keyed JSON records.

A topic is either a Kafka topic or a folder of archived records with the
Kafka record columns ``key, value, topic, partition, offset, timestamp``.
The same functions serve batch jobs and streaming queries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_KEY = ["topic", "partition", "offset"]

# The eight fields of a raw message on the wire, in wire order.
RAW_FIELDS = ["id", "network_type", "user_id", "user_name", "chat_id", "chat_name", "text", "created_at"]
# Fields of later stages that are not plain text once decoded.
TIME_FIELDS = ("created_at", "translated_at", "prepared_at", "processed_at")
LIST_FIELDS = ("text_words",)


def _record_schema(content: T.DataType) -> T.StructType:
    header = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", content)])
    columns = {
        "key": content,
        "value": content,
        "topic": T.StringType(),
        "partition": T.IntegerType(),
        "offset": T.LongType(),
        "timestamp": T.TimestampType(),
        "headers": T.ArrayType(header),
    }
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


ARCHIVE_SCHEMA = _record_schema(T.BinaryType())
# The same columns where keys and values are stored as text (JSON files).
TEXT_ARCHIVE_SCHEMA = _record_schema(T.StringType())
# A record that a stage writes names the raw record that it comes from in headers.
ORIGIN = {"topic": "string", "partition": "int", "offset": "long", "timestamp": "long"}
# Timestamps written to the wire: ISO-8601 in UTC with an explicit offset.
WIRE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
WIRE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": WIRE_TIMESTAMP_FORMAT,
    "timeZone": "UTC",
}


RECORD_JSON_OPTIONS = {"timestampFormat": WIRE_TIMESTAMP_FORMAT, "timeZone": "UTC"}
# Texts and field names repeat in every record, so compressed files take a fraction of the space.
RECORD_FILE_OPTIONS = {**RECORD_JSON_OPTIONS, "compression": "gzip"}


@dataclass(frozen=True)
class Topic:
    """Where a topic lives.

    ``path`` names a folder of record files (``fmt`` parquet or json), or a
    pattern of such folders.
    Alternatively ``kafka_servers`` and ``kafka_topic`` name a Kafka topic.
    """

    path: str | None = None
    fmt: str = "parquet"
    kafka_servers: str | None = None
    kafka_topic: str | None = None

    @property
    def is_kafka(self) -> bool:
        return self.kafka_servers is not None


def _from_origin(name: str) -> Column:
    """A record column of the raw record that a record comes from, or its own if it names none."""
    headers = F.filter("headers", lambda h: h["key"] == f"origin_{name}")
    value = F.get(headers, F.lit(0))["value"].cast("string").cast(ORIGIN[name])
    return F.coalesce(F.timestamp_micros(value) if name == "timestamp" else value, F.col(name)).alias(name)


def origin_headers() -> Column:
    """Headers that name the record in topic, partition, offset and timestamp as the origin."""
    values = {name: F.unix_micros("timestamp") if name == "timestamp" else F.col(name) for name in ORIGIN}
    pairs = [F.struct(F.lit(f"origin_{name}").alias("key"), v.cast("string").cast("binary").alias("value")) for name, v in values.items()]
    return F.array(*pairs).alias("headers")


def _text_columns(df: DataFrame) -> DataFrame:
    return df.select(
        *[_from_origin(name) for name in RECORD_KEY],
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        _from_origin("timestamp"),
    )


def read_records(
    spark: SparkSession,
    topic: Topic,
    *,
    stream: bool = False,
    distinct: bool = True,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Records of a topic from its earliest offset, key and value as text.

    A record that a stage has written goes by the topic, partition, offset and
    timestamp of the raw record that it comes from, which its headers name. So a
    record that was written twice is known again, whatever its own offsets are.

    Archives can hold the same record twice. In batch mode each (topic,
    partition, offset) appears once, unless ``distinct`` is off. A stream
    passes every copy on, however late; its micro-batches go through
    :func:`chatsieve.streaming.sinks.store_new_records`, which drops them.
    """
    reader = spark.readStream if stream else spark.read
    if topic.is_kafka:
        reader = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", topic.kafka_servers)
            .option("subscribe", topic.kafka_topic)
            .option("startingOffsets", "earliest")
            .option("includeHeaders", "true")
        )
        if stream and max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        raw = reader.load()
    else:
        schema = TEXT_ARCHIVE_SCHEMA if topic.fmt == "json" else ARCHIVE_SCHEMA
        reader = reader.format(topic.fmt).schema(schema)
        if topic.fmt == "json":
            reader = reader.options(**RECORD_JSON_OPTIONS)
        if stream and max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        raw = reader.load(topic.path)
    records = _text_columns(raw)
    return records if stream or not distinct else records.dropDuplicates(RECORD_KEY)


def parse_created_at(column: Column) -> Column:
    """ISO-8601 text to an instant: with an offset as given, without as UTC.

    Anything that does not start with a full date (empty, words, epoch
    numbers, a time alone) becomes null. The result does not depend on the
    session time zone.
    """
    column = F.regexp_replace(column, r"^([^:]*:[0-9]{2})(?![:0-9])", "$1:00")  # seconds may be left out
    day = column.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    has_offset = column.rlike(r":[0-9]{2}.*(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")
    instant = F.when(day, F.concat(column, F.lit("T00:00:00Z"))).when(has_offset, column).otherwise(F.concat(column, F.lit("Z")))
    return F.when(column.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.try_to_timestamp(instant))


def json_object(value: Column | str, fields: list[str]) -> Column:
    """The named fields of a JSON object as a struct of texts, or null for any other value.

    The value is parsed twice: as a member of an outer object with a second member
    after it, and as an element of an array with a second element after it. Broken JSON
    fails in both. Whatever follows a complete object can continue an outer object or an
    array, or close it early, but not both.
    """
    return _complete_object(_parsed_twice(value, fields))


def _parsed_twice(value: Column | str, fields: list[str]) -> Column:
    inner = T.StructType([T.StructField(f, T.ArrayType(T.StringType()) if f in LIST_FIELDS else T.StringType()) for f in fields])
    outer = T.StructType(
        [T.StructField("object", inner), T.StructField("closed", T.BooleanType()), T.StructField("broken", T.StringType())]
    )
    value = F.col(value) if isinstance(value, str) else value
    options = {"columnNameOfCorruptRecord": "broken", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(F.concat(F.lit('{"object":'), value, F.lit(',"closed":true}')), outer, options)
    elements = F.from_json(F.concat(F.lit("["), value, F.lit(",{}]")), T.ArrayType(T.StructType([])), options)
    return F.struct(parsed.alias("parsed"), elements.alias("elements"))


def _complete_object(twice: Column) -> Column:
    parsed = twice["parsed"]
    return F.when(parsed["broken"].isNull() & parsed["closed"] & (F.size(twice["elements"]) == 2), parsed["object"])


def _with_parsed(records: DataFrame, fields: list[str]) -> DataFrame:
    needed = fields if "text" in fields else [*fields, "text"]
    # As a generated column, the value is parsed once and not again for every field and filter.
    parsed = records.select("*", F.explode(F.array(_parsed_twice("value", needed))).alias("_twice"))
    return parsed.withColumn("_msg", _complete_object(F.col("_twice"))).withColumn(
        "reject_reason",
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("_msg").isNull(), F.lit("bad_json"))
        .when(F.col("_msg.text").isNull(), F.lit("missing_text")),
    )


def _typed(field: str) -> Column:
    column = F.col(f"_msg.{field}")
    if field in TIME_FIELDS:
        column = parse_created_at(column)
    elif field == "propaganda":
        column = column.cast("double")
    elif field == "weights_version":
        column = column.cast("int")
    elif field == "is_propaganda":
        column = column == "1"
    return column.alias(field)


def decode_messages(
    records: DataFrame, *, require_text: bool = False, fields: list[str] = RAW_FIELDS, keep_value: bool = False, extra: Sequence[str] = ()
) -> DataFrame:
    """Flat typed message columns for every record whose value is a JSON object.

    ``fields`` are those of the topic at hand, by default the raw one.
    Identifier fields stay text (a JSON number becomes its decimal text),
    unknown fields are dropped and times become timestamps.
    With ``require_text`` records without text are dropped as well.
    Record columns (topic, partition, offset, key, timestamp) are kept, those named
    in ``extra``, and the JSON value too with ``keep_value``.
    """
    parsed = _with_parsed(records, fields)
    bad = ["null_value", "bad_json"] + (["missing_text"] if require_text else [])
    kept = parsed.where(F.col("reject_reason").isNull() | ~F.col("reject_reason").isin(bad))
    return kept.select(*RECORD_KEY, "key", "timestamp", *extra, *(["value"] if keep_value else []), *[_typed(f) for f in fields])


def rejected_records(records: DataFrame, fields: list[str] = RAW_FIELDS) -> DataFrame:
    """Records the message stages cannot process, with the reason.

    ``null_value`` for a tombstone, ``bad_json`` when the value is not a JSON
    object, ``missing_text`` when the object has no text or a null one.
    """
    return (
        _with_parsed(records, fields)
        .where(F.col("reject_reason").isNotNull())
        .select("topic", "partition", "offset", "key", "value", "timestamp", F.col("reject_reason").alias("reason"))
    )


def encode_value(columns: list[str] | None = None) -> Column:
    """JSON object text of the given columns; nulls kept as JSON null."""
    columns = columns or RAW_FIELDS
    return F.to_json(F.struct(*[F.col(c) for c in columns]), WIRE_JSON_OPTIONS)


def encode_messages(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keyed wire records: the key is kept, the message becomes a JSON value."""
    return messages.select("partition", "offset", "key", encode_value(columns).alias("value"))


def write_records(records: DataFrame, topic: Topic, *, mode: str = "append") -> None:
    """Batch-write ``key, value`` records, with ``headers`` if there are any, to a Kafka topic or a folder."""
    out = records.select(F.col("key").cast("string"), F.col("value").cast("string"), *[c for c in records.columns if c == "headers"])
    if topic.is_kafka:
        (
            out.write.format("kafka")
            .option("kafka.bootstrap.servers", topic.kafka_servers)
            .option("topic", topic.kafka_topic)
            .save()
        )
    else:
        out.write.mode(mode).format(topic.fmt).save(topic.path)


def write_record_batch(records: DataFrame, topic: Topic, batch_id: int) -> None:
    """Writes one micro-batch of records to a topic.

    Every record carries its origin in headers. A folder gets a sub-folder per batch,
    which a repeated batch replaces. In Kafka a batch that is repeated after a failure
    arrives twice, under new offsets; readers know its records by their origin.
    """
    out = records.withColumn("headers", origin_headers())
    if topic.is_kafka:
        write_records(out, topic)
    else:
        schema = TEXT_ARCHIVE_SCHEMA if topic.fmt == "json" else ARCHIVE_SCHEMA
        writer = out.select([F.col(c.name).cast(c.dataType) for c in schema]).write.mode("overwrite").format(topic.fmt)
        if topic.fmt == "json":
            writer = writer.options(**RECORD_FILE_OPTIONS)
        writer.save(f"{topic.path}/batch_id={batch_id}")


def written_batches(topic: Topic) -> Topic:
    """The topic as the next stage reads it: all batches that a folder holds."""
    return topic if topic.is_kafka else replace(topic, path=f"{topic.path}/batch_id=*")

"""Change decoding: from topic records to typed after-images.

The same functions serve batch DataFrames and streaming ones, since every step
is a per-record projection or filter. Input records have the topic columns
``topic, partition, offset, timestamp, value`` (value as bytes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions import envelopes as E
from vaultline.functions.conform import conform_money, exact_number
from vaultline.functions.money import MONEY
from vaultline.functions.times import iso_instant

TABLES = ("customers", "accounts", "transactions")

# Typed columns of each table's after-image, in source order.
IMAGE_COLUMNS = {
    "customers": [
        ("id", "bigint"), ("first_name", "string"), ("last_name", "string"),
        ("email", "string"), ("created_at", "timestamp"),
    ],
    "accounts": [
        ("id", "bigint"), ("customer_id", "bigint"), ("account_type", "string"),
        ("balance", MONEY), ("currency", "string"), ("created_at", "timestamp"),
    ],
    "transactions": [
        ("id", "bigint"), ("account_id", "bigint"), ("txn_type", "string"),
        ("amount", MONEY), ("related_account_id", "bigint"), ("status", "string"),
        ("created_at", "timestamp"),
    ],
}
MONEY_COLUMNS = {"accounts": "balance", "transactions": "amount"}


def table_of(topic: Column | str) -> Column:
    """The table a topic carries: the part after its last dot."""
    t = F.col(topic) if isinstance(topic, str) else topic
    return F.substring_index(t, ".", -1)


def route_changes(records: DataFrame, tables: tuple[str, ...] = TABLES) -> DataFrame:
    """Records of the included tables, with a ``table_name`` column."""
    return records.withColumn("table_name", table_of("topic")).filter(
        F.col("table_name").isin(*tables)
    )


def route_counts(records: DataFrame, tables: tuple[str, ...] = TABLES) -> DataFrame:
    """Per included table: all records, and distinct (partition, offset) pairs."""
    per_position = route_changes(records, tables).groupBy(
        "table_name", "partition", "offset"
    ).agg(F.count(F.lit(1)).alias("copies"))
    return per_position.groupBy("table_name").agg(
        F.sum("copies").cast("bigint").alias("records"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_records"),
    )


def dealt(records: DataFrame, table: str) -> DataFrame:
    """The records of one table, dealt evenly over the cores.

    Stored records are small beside the work of parsing them, and sorted by topic: the few tasks that read
    them would leave most of this work to some of them.
    """
    cores = records.sparkSession.sparkContext.defaultParallelism
    return route_changes(records, (table,)).select(*records.columns).repartition(cores)


def with_envelope(records: DataFrame) -> DataFrame:
    """Adds the parsed envelope once per record: ``env`` (NULL when the value is not
    a JSON object), ``wrapped`` and ``body`` (the payload of a wrapped envelope,
    else the envelope itself). Later steps read these columns instead of parsing
    again."""
    sealed = records.withColumn("seal", E.sealed(F.col("value")))
    parsed = sealed.withColumn("env", E.envelope(F.col("seal"), F.col("value"))).drop("seal")
    v = F.col("env")
    wrapped = parsed.withColumn("wrapped", v.isNotNull() & E.wrapped(v))
    return wrapped.withColumn(
        "body",
        F.when(F.col("wrapped"), F.try_variant_get(v, "$.payload", "variant")).otherwise(v),
    )


def body(field: str, type_: str) -> Column:
    return F.try_variant_get(F.col("body"), f"$.{field}", type_)


def parse_envelopes(records: DataFrame) -> DataFrame:
    """Classify each record's envelope: valid, wrapped, has_schema and op."""
    env = with_envelope(route_changes(records))
    v = F.col("env")
    valid = v.isNotNull()
    return env.select(
        "topic",
        "partition",
        "offset",
        valid.alias("valid"),
        F.col("wrapped"),
        (valid & E.has_schema(v)).alias("has_schema"),
        F.when(valid, body("op", "string")).alias("op"),
    )


def has_image() -> Column:
    """Whether the envelope's after-image is an object with fields."""
    return F.coalesce(F.size(F.try_variant_get(body("after", "variant"), "$", E.IMAGE_MAP_TYPE)) > 0, F.lit(False))


def images(records: DataFrame, tables: tuple[str, ...] = TABLES) -> DataFrame:
    """Records that carry an after-image, with ``table_name, env, image, op``."""
    env = with_envelope(route_changes(records, tables))
    # Keeping rows through a one-element array and ``inline`` (a generator) stops
    # the optimizer from pushing the image test below the parse, where it would
    # substitute and re-run the JSON parse for every reference.
    candidate = F.array(F.struct(body("after", "variant").alias("image")))
    kept = F.filter(candidate, lambda x: F.coalesce(
        F.size(F.try_variant_get(x["image"], "$", E.IMAGE_MAP_TYPE)) > 0, F.lit(False)
    ))
    return env.select("*", F.inline(kept)).withColumn("op", body("op", "string"))


def after_images(records: DataFrame) -> DataFrame:
    """One row per record with an after-image; the image as compact JSON text."""
    return images(records).select(
        "table_name",
        "partition",
        "offset",
        "op",
        E.image_get(F.col("image"), "id", "bigint").alias("id"),
        F.to_json(F.col("image")).alias("image"),
    )


def decode_table(records: DataFrame, table: str, lineage: tuple[str, ...] = ("partition", "offset", "op")) -> DataFrame:
    """Typed after-images of one table with their lineage."""
    img = images(records, (table,))
    if table in MONEY_COLUMNS:
        img = img.withColumn("decimals", E.decimal_fields(F.col("env")))
    image = F.col("image")
    cols = []
    for name, type_ in IMAGE_COLUMNS[table]:
        if name == MONEY_COLUMNS.get(table):
            cols.append(_money(image, name).alias(name))
        elif type_ == "timestamp":
            cols.append(iso_instant(E.image_get(image, name, "string")).alias(name))
        else:
            cols.append(E.image_get(image, name, type_).alias(name))
    return img.select(*lineage, *cols)


def _money(image: Column, field: str) -> Column:
    """A money field: decoded base64 when ``decimals`` declares it, else the JSON number."""
    match = F.filter(F.col("decimals"), lambda f: f["field"] == field)
    scale = F.try_element_at(match, F.lit(1))["scale"]
    return F.when(
        scale.isNotNull(),
        E.decode_base64_decimal(E.image_get(image, field, "string"), scale),
    ).otherwise(E.image_get(image, field, MONEY))


def decode_decimals(records: DataFrame) -> DataFrame:
    """One row per record and base64 decimal field present in its after-image."""
    image_map = F.try_variant_get(body("after", "variant"), "$", E.IMAGE_MAP_TYPE)
    env = with_envelope(route_changes(records)).withColumns(
        {"image": F.when(F.col("wrapped"), image_map), "decimals": E.decimal_fields(F.col("env"))}
    )
    held = F.filter("decimals", lambda f: F.coalesce(F.map_contains_key("image", f["field"]), F.lit(False)))
    fields = env.select("table_name", "partition", "offset", "image", F.explode(held).alias("f"))
    encoded = F.try_variant_get(F.element_at("image", F.col("f.field")), "$", "string")
    return fields.select(
        "table_name",
        "partition",
        "offset",
        F.col("f.field").alias("field"),
        encoded.alias("encoded"),
        E.decode_base64_decimal(encoded, F.col("f.scale")).alias("value"),
    )


def next_offsets(records: DataFrame) -> DataFrame:
    """Per topic and partition, one past the greatest offset that carried an image."""
    return images(records).groupBy("topic", "partition").agg(
        (F.max("offset") + 1).cast("bigint").alias("next_offset")
    )


def repair_amounts(records: DataFrame) -> DataFrame:
    """Transaction amounts as exact decimals, whether numbers, numeric text or
    base64 two's-complement text at scale 2; anything else gives NULL.

    Numbers with more than two decimals are rounded half to even, as loads do.
    """
    img = images(records, ("transactions",))
    text = E.image_get(F.col("image"), "amount", "string")
    amount = F.when(exact_number(text).isNotNull(), conform_money(text)["value"]).otherwise(E.decode_base64_decimal(text, 2))
    return img.select("partition", "offset", E.image_get(F.col("image"), "id", "bigint").alias("id"), amount.alias("amount"))


def dedupe_change_records(records: DataFrame) -> DataFrame:
    """One record per (topic, partition, offset), with the number of copies."""
    return records.groupBy("topic", "partition", "offset").agg(
        F.any_value("timestamp").alias("timestamp"),
        E.value_text(F.any_value("value")).alias("value"),
        F.count(F.lit(1)).cast("bigint").alias("copies"),
    )


def bad_changes(records: DataFrame) -> DataFrame:
    """Records of the included tables whose value is not a complete JSON object."""
    return with_envelope(route_changes(records)).filter(F.col("env").isNull()).select(
        "topic",
        "partition",
        "offset",
        E.value_text(F.col("value")).alias("value"),
        F.octet_length("value").cast("int").alias("length"),
    )


def change_text(records: DataFrame) -> DataFrame:
    """Records of the included topics with their value as text."""
    return route_changes(records).select(
        "topic", "partition", "offset", "timestamp", E.value_text(F.col("value")).alias("value")
    )


def deleted_ids(records: DataFrame, table: str) -> DataFrame:
    """``before.id`` of valid delete records of one table."""
    env = with_envelope(route_changes(records, (table,))).filter(F.col("env").isNotNull())
    return env.filter(body("op", "string") == "d").select(
        body("before.id", "bigint").alias("deleted_id")
    ).filter(F.col("deleted_id").isNotNull()).distinct()


def delete_impact(records: DataFrame) -> DataFrame:
    """For deleted accounts: transactions a cascade removes and transfers that block."""
    deleted = deleted_ids(records, "accounts")
    txns = decode_table(records, "transactions").select(
        F.col("id").alias("transaction_id"), "account_id", "related_account_id"
    ).distinct()
    removed = txns.join(
        deleted, txns["account_id"] == deleted["deleted_id"], "inner"
    ).select("deleted_id", "transaction_id", F.lit("removed").alias("effect"))
    survivors = txns.join(
        deleted.withColumnRenamed("deleted_id", "account_id"), "account_id", "left_anti"
    )
    blocks = survivors.join(
        deleted, survivors["related_account_id"] == deleted["deleted_id"], "inner"
    ).select("deleted_id", "transaction_id", F.lit("blocks").alias("effect"))
    return removed.unionByName(blocks).distinct().select(
        F.col("deleted_id").alias("deleted_account_id"), "transaction_id", "effect"
    )


def keyed_changes(records: DataFrame, table: str) -> DataFrame:
    """Every change of one table, deletes included, with its id as ``key``, what orders it
    (``lsn, partition, offset``), ``deleted``, ``changed_at`` and the typed image."""
    env = with_envelope(route_changes(records, (table,)))
    raw_image = body("after", "variant")
    as_map = F.try_variant_get(raw_image, "$", E.IMAGE_MAP_TYPE)
    env = env.withColumn("image", F.when(as_map.isNotNull() & (F.size(as_map) > 0), raw_image))
    if table in MONEY_COLUMNS:
        env = env.withColumn("decimals", E.decimal_fields(F.col("env")))
    image = F.col("image")
    is_delete = F.coalesce(body("op", "string") == "d", F.lit(False))
    typed = []
    for name, type_ in IMAGE_COLUMNS[table]:
        if name == MONEY_COLUMNS.get(table):
            typed.append(_money(image, name).alias(name))
        elif type_ == "timestamp":
            typed.append(iso_instant(E.image_get(image, name, "string")).alias(name))
        else:
            typed.append(E.image_get(image, name, type_).alias(name))
    change = F.struct(
        F.when(is_delete, body("before.id", "bigint"))
        .otherwise(E.image_get(image, "id", "bigint"))
        .alias("key"),
        body("source.lsn", "bigint").alias("lsn"),
        "partition",
        "offset",
        is_delete.alias("deleted"),
        image.isNotNull().alias("has_image"),
        F.timestamp_millis(body("source.ts_ms", "bigint")).alias("changed_at"),
        *typed,
    )
    # A generator keeps the filter from being pushed below the parse, as in ``images``.
    kept = F.filter(F.array(change), lambda c: c["key"].isNotNull() & (c["deleted"] | c["has_image"]))
    return env.select(F.inline(kept)).drop("has_image")

"""Entity resolution for machines that are named differently across sources."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    nullif,
    regexp_replace,
    struct,
    when,
)

from rackledger.estate.ownership import is_item_class
from rackledger.estate.vms import RETIRED, get_exports_with_object_id, preference
from rackledger.functions.identifiers import host_key, ipv4_addresses
from rackledger.functions.numbers import zero_if_null
from rackledger.functions.text import fold, name_key
from rackledger.functions.times import SECONDS_PER_DAY, seconds_interval
from rackledger.operators.ordered import as_of_join
from rackledger.operators.relational import (
    keep_first_per_group,
    union_by_name,
    anti_join,
)
from rackledger.operators.skew import size_aware_skew_join, skew_join
from rackledger.operators.spelling import find_one_edit_pairs
from rackledger.sources.storage import materialize, store_table
from rackledger.sources.tables import Source, read_table, read_tables

# Trust level of each source's names. A name is only corrected to a spelling from a more trusted source.
_TRUST = {
    "vm_info": 3,
    "server_lifecycle": 2,
    "config_items": 2,
    "vm_details": 1,
    "sustainability": 1,
}


def find_similar_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """Pair each `name` with every `known_name` matching it after stripping the `domain`, or else within `one_edit`."""
    short_names = names.withColumn("known_name", host_key("name")).filter(
        "name <> known_name"
    )
    pairs = union_by_name(
        skew_join(short_names, known, "known_name", "left_semi").withColumn(
            "is_domain", lit(True)
        ),
        find_one_edit_pairs(names, known).withColumn("is_domain", lit(False)),
    )
    reason = when(bool_or("is_domain"), "domain").otherwise("one_edit")
    return pairs.groupBy("name", "known_name").agg(reason.alias("reason"))


def unmatched_resource_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest likely inventory names for meter names that have no match in the inventory."""
    sustainability, items = read_tables(spark, source, "sustainability", "config_items")
    names = items.filter(is_item_class("hardware", "server")).select(
        fold("item_name").alias("known_name")
    )
    known = names.filter(col("known_name") != "").distinct()
    readings = sustainability.select(
        fold("resource_name").alias("name"), "reading_id"
    ).filter(col("name") != "")
    unmatched = store_table(
        anti_join(readings.select("name").distinct(), known.toDF("name"), "name"),
        "unmatched",
    )
    reading_counts = (
        skew_join(readings, unmatched, "name", "inner")
        .distinct()
        .groupBy("name")
        .count()
    )
    return reading_counts.join(
        find_similar_names(unmatched, known), "name", "left"
    ).select(
        col("name").alias("resource_name"),
        col("known_name").alias("suggested_name"),
        "reason",
        col("count").alias("readings"),
    )


def machine_identity_resolution(
    spark: SparkSession, source: Source, order_lead_days: int = 30
) -> DataFrame:
    """Resolve every export, detail, lifecycle and configuration record, and every meter, to a machine ID.

    A machine is identified by its `object_id` in the export, across all its historical names. `matched_by` holds
    the first rule that matched the record:

    - `object_id`: the record contains the ID;
    - `address`: several machines have used the name, and the record's IPv4 addresses identify exactly one;
    - `time`: of several machines, this one had the name at the record's timestamp, or has it now if there is none;
    - `predecessor`: the lifecycle entry ended before any machine with that name was created, so it represents a
      separate, earlier machine;
    - `name`: the record falls back to the first machine that used the name;
    - `unexported`: the name is not in the export (e.g. a physical host), so the name itself identifies the machine;
    - `unnamed`: the record has no usable identifier, and `machine_id` is null.

    Before matching, a name is corrected to `machine_name` if a more trusted source has it without the domain or
    one edit away, provided the correction is unambiguous and changes no digit. `namesakes` counts the machines
    that have used the name, as a measure of ambiguity. A meter has one row for each machine it measured. A machine
    is expected in the export within `order_lead_days` of its lifecycle entry.
    """
    tables = {table: read_table(spark, source, table) for table in _TRUST}
    records = _build_record_mentions(tables, order_lead_days)
    readings = tables["sustainability"].select(
        fold("resource_name").alias("meter"), "measured_at"
    )
    meters = materialize(readings.select("meter").dropna().distinct())
    mentions = union_by_name(
        records, _select_mentions("sustainability", meters, "meter", "meter")
    )
    name_assignments = materialize(_build_name_assignments(tables["vm_info"]))
    name_lookup = store_table(_build_name_lookup(mentions, name_assignments), "names")

    # Only the few names used by multiple machines need disambiguating by address and timestamp.
    is_ambiguous = isnull("object_id") & (zero_if_null("namesakes") > 1)
    unambiguous = size_aware_skew_join(mentions, name_lookup, "spelling").filter(
        ~is_ambiguous
    )
    timestamped_mentions = union_by_name(
        records,
        _select_mentions(
            "sustainability", readings, "meter", "meter", seen_at=col("measured_at")
        ),
    )
    ambiguous = store_table(
        size_aware_skew_join(
            timestamped_mentions, name_lookup, "spelling", "inner"
        ).filter(is_ambiguous),
        "contested",
    )
    resolved = union_by_name(
        unambiguous, _with_candidate_machines(ambiguous, records, name_assignments)
    ).withColumn("link", _select_first_match())
    return resolved.select(
        "source_table",
        "record_key",
        col("name").alias("machine_name"),
        "link.*",
        zero_if_null("namesakes").alias("namesakes"),
    ).distinct()


def _select_mentions(
    table: str, rows: DataFrame, key: str, name: str, **attributes: Column
) -> DataFrame:
    return rows.select(
        lit(table).alias("source_table"),
        lit(_TRUST[table]).alias("trust"),
        col(key).cast("string").alias("record_key"),
        nullif(name_key(name), lit("")).alias("spelling"),
        *[column.alias(alias) for alias, column in attributes.items()],
    )


def _build_record_mentions(
    tables: dict[str, DataFrame], order_lead_days: int
) -> DataFrame:
    """Extract each record's machine name as `spelling`, plus its object ID, addresses and timestamp where available."""

    def select_vm_mentions(table: str, **attributes: Column) -> DataFrame:
        return _select_mentions(
            table, tables[table], "record_id", "vm_name", **attributes
        )

    expected_by = col("created_date") + seconds_interval(
        order_lead_days * SECONDS_PER_DAY
    )
    checked_out_at = when(
        col("checked_out_date") >= col("created_date"), col("checked_out_date")
    )
    has_ended = checked_out_at.isNotNull() | (fold("hardware_status") == RETIRED)
    primary_addresses = ipv4_addresses("primary_ip_address")
    return union_by_name(
        select_vm_mentions(
            "vm_info",
            object_id=fold("object_id"),
            addresses=primary_addresses,
            seen_at=col("exported_at"),
        ),
        select_vm_mentions("vm_details", addresses=ipv4_addresses("ipv4_address")),
        select_vm_mentions(
            "server_lifecycle",
            seen_at=least(expected_by, checked_out_at),
            ended=has_ended,
        ),
        _select_mentions(
            "config_items",
            tables["config_items"].filter(is_item_class("hardware", "server")),
            "sys_id",
            "item_name",
        ),
    )


def _build_name_assignments(vm_info: DataFrame) -> DataFrame:
    """Return when each machine got each name: at creation for its first name, at first export for later names."""
    exports = get_exports_with_object_id(
        vm_info, "vm_name", "power_state", "create_date"
    ).withColumn("name", name_key("vm_name"))
    names = (
        exports.filter(col("name") != "")
        .groupBy("object_id", "name")
        .agg(
            F.min("exported_at").alias("seen"),
            F.min("create_date").alias("born"),
            F.max(preference()).alias("rank"),
        )
    )
    machines = names.groupBy("object_id").agg(
        F.min("seen").alias("first_seen"), F.min("born").alias("created")
    )
    valid_from = when(
        col("seen") == col("first_seen"), least("created", "seen")
    ).otherwise(col("seen"))
    return skew_join(names, machines, "object_id").select(
        "name", "object_id", "created", "rank", valid_from.alias("since")
    )


def _build_name_lookup(mentions: DataFrame, name_assignments: DataFrame) -> DataFrame:
    """Map each `spelling` to its canonical `name` and a summary of the machines that have used that name."""
    spellings = mentions.dropna(subset="spelling").groupBy(
        col("spelling").alias("name")
    )
    names = materialize(spellings.agg(F.max("trust").alias("trust")))
    corrected_names = names.join(
        _find_spelling_corrections(names), "name", "left"
    ).select(
        col("name").alias("spelling"), coalesce("known_name", "name").alias("name")
    )
    name_stats = name_assignments.groupBy("name").agg(
        count("*").alias("namesakes"),
        F.min("created").alias("first_created"),
        min_by("object_id", struct("since", "object_id")).alias("first_holder"),
        F.max("since").alias("last_handover"),
    )
    return skew_join(corrected_names, name_stats, "name")


def _with_candidate_machines(
    ambiguous: DataFrame, records: DataFrame, name_assignments: DataFrame
) -> DataFrame:
    """Add the machine uniquely identified by each mention's addresses, and the one with its name as of its timestamp.

    An address identifies a machine only if no other machine with the same name has used it.
    """
    address = explode("addresses").alias("address")
    machine_addresses = records.dropna(subset="object_id").select(
        col("spelling").alias("name"), address, "object_id"
    )
    unique_object_id = when(
        F.min("object_id") == F.max("object_id"), F.min("object_id")
    )
    address_lookup = machine_addresses.groupBy("name", "address").agg(
        unique_object_id.alias("object_id")
    )
    record_keys = ["source_table", "record_key"]
    mention_addresses = ambiguous.filter(isnotnull("addresses")).select(
        *record_keys, "name", address
    )
    address_matches = (
        skew_join(mention_addresses, address_lookup, ["name", "address"])
        .groupBy(*record_keys)
        .agg(unique_object_id.alias("address_holder"))
    )
    with_address_match = skew_join(
        ambiguous.drop("addresses"), address_matches, record_keys
    )
    with_as_of_time = with_address_match.withColumn(
        "since", coalesce("seen_at", "last_handover")
    )
    deduplicated_assignments = keep_first_per_group(
        name_assignments, ["name", "since"], [desc("rank")]
    ).select("name", "since", col("object_id").alias("record_key"), "object_id")
    return as_of_join(
        materialize(with_as_of_time),
        deduplicated_assignments,
        ["name"],
        "since",
        "record_key",
    )


def _find_spelling_corrections(names: DataFrame) -> DataFrame:
    """Map each misspelled `name` to a more trusted `known_name`, provided exactly one matches."""
    correctable_names = names.filter(col("trust") < max(_TRUST.values()))
    trusted_names = names.filter(col("trust") > min(_TRUST.values())).toDF(
        "known_name", "known_trust"
    )
    pairs = find_similar_names(
        correctable_names.select("name"), trusted_names.select("known_name")
    )
    # Machines are densely numbered, so a different digit indicates a different machine rather than a typo.
    has_same_digits = regexp_replace("name", "[^0-9]", "") == regexp_replace(
        "known_name", "[^0-9]", ""
    )
    candidates = skew_join(
        pairs.filter((col("reason") == "domain") | has_same_digits),
        trusted_names,
        "known_name",
        "inner",
    )
    direct_corrections = materialize(
        candidates.join(correctable_names, "name")
        .filter("known_trust > trust")
        .groupBy("name")
        .agg(when(count("*") == 1, F.min("known_name")).alias("known_name"))
    )
    # With three trust levels, a correction chain has at most two hops, so one self-join is enough.
    chained_corrections = skew_join(
        direct_corrections,
        direct_corrections.toDF("known_name", "final_name"),
        "known_name",
    )
    return chained_corrections.select(
        "name", coalesce("final_name", "known_name").alias("known_name")
    )


def _select_first_match() -> Column:
    is_predecessor = col("ended") & (col("seen_at") < col("first_created"))
    rules = {
        "object_id": col("object_id"),
        "address": col("address_holder"),
        "time": col("as_of.object_id"),
        "predecessor": when(is_predecessor, concat(lit("lifecycle:"), "record_key")),
        "name": col("first_holder"),
        "unexported": concat(lit("name:"), "name"),
    }

    def build_match(machine_id: Column, rule: str) -> Column:
        return struct(machine_id.alias("machine_id"), lit(rule).alias("matched_by"))

    matches = [
        when(machine_id.isNotNull(), build_match(machine_id, rule))
        for rule, machine_id in rules.items()
    ]
    return coalesce(*matches, build_match(lit(None).cast("string"), "unnamed"))

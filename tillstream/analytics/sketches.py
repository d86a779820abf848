"""Approximate analytics using compact sketches and Bloom filters."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, expr, lit

from tillstream.functions.dates import utc_month
from tillstream.functions.lines import IS_DATED, LOAD_MONTH
from tillstream.operators.codec import decode_valid_lines
from tillstream.plans.joins import join_large
from tillstream.plans.scratch import new_run_folder
from tillstream.session import get_parallelism
from tillstream.sinks.tables import save_table
from tillstream.sources.dataset import load

# 2^14 registers take 8 KB and give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14

# Setting six bits in one 64-bit word, at 24 bits per invoice, gives a false positive rate of about 0.1%.
_BLOOM_BITS_PER_INVOICE = 24
_BLOOM_NUM_HASHES = 6


def build_monthly_sketches(lines: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of invoices and customers for each processing month."""

    def hll_sketch_sql(column: str) -> str:
        # Hash values first because the sketch would otherwise ignore empty strings.
        return f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {_HLL_REGISTER_BITS})"

    return lines.groupBy(expr(f"{LOAD_MONTH} AS load_month")).agg(
        expr("count(*) AS row_count"),
        expr(f"{hll_sketch_sql('invoice_no')} AS invoices"),
        expr(f"{hll_sketch_sql('customer_id')} AS customers"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct invoices and customers from `build_monthly_sketches` output."""
    sketch_columns = ("invoices", "customers")
    cumulative_window = "OVER (ORDER BY load_month)"
    return sketches.selectExpr(
        "load_month",
        "row_count",
        *(f"hll_sketch_estimate({name}) AS {name}" for name in sketch_columns),
        *(
            f"hll_sketch_estimate(hll_union_agg({name}) {cumulative_window}) AS {name}_to_date"
            for name in sketch_columns
        ),
    )


def delivery_delays(messages: DataFrame) -> DataFrame:
    """Compute the min, max and approximate quantiles of invoice-to-topic latency by month sent."""
    return (
        decode_valid_lines(messages, ["invoice_date"], keep=["sent_at"])
        .where(IS_DATED)
        .selectExpr(
            "unix_millis(sent_at) AS sent_ms",
            "unix_millis(sent_at) - invoice_date AS delay",
        )
        .groupBy(utc_month("sent_ms").alias("sent_month"))
        .agg(
            expr("count(*) AS messages"),
            expr("min(delay) AS min_ms"),
            expr("max(delay) AS max_ms"),
            expr("approx_percentile(delay, array(0.5, 0.9, 0.99), 2000) AS found"),
        )
        .selectExpr(
            "* EXCEPT (found)",
            "found[0] AS p50_ms",
            "found[1] AS p90_ms",
            "found[2] AS p99_ms",
        )
    )


def hot_keys(messages: DataFrame, one_in: int = 200) -> DataFrame:
    """Find keys that account for at least `1 / one_in` of keyed messages, using a frequent-items sketch.

    Counts are never underestimated, and are overestimated by less than a quarter of that threshold.
    """
    # With m counters, the sketch's error is less than 3.5 / m of the total message count.
    num_counters = 14 * one_in
    num_merge_groups = get_parallelism(messages.sparkSession)
    return (
        messages.where("msg_key IS NOT NULL")
        # Merge in two stages so that no single task receives a sketch from every input split.
        .selectExpr(
            "hex(msg_key) AS spelled",
            f"spark_partition_id() % {num_merge_groups} AS merger",
        )
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(spelled, {num_counters}) AS sketch"),
            expr("count(*) AS messages"),
        )
        # Group by a constant so empty input yields no rows; a global aggregate would fail to combine zero sketches.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            expr("sum(messages) AS total_messages"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {2 * one_in}))", "total_messages"
        )
        .where(f"count * {one_in} >= total_messages")
        .selectExpr(
            "unhex(item) AS msg_key", "count AS estimated_messages", "total_messages"
        )
    )


def _bloom_probe_sql(num_words: int) -> tuple[str, str]:
    """Return SQL expressions for an invoice number's Bloom filter word index and bit mask."""
    bit_positions = (
        f"int(shiftright(xxhash64(1, invoice_no), {6 * i}) & 63)"
        for i in range(_BLOOM_NUM_HASHES)
    )
    bit_masks = (f"shiftleft(1L, {position})" for position in bit_positions)
    return (
        f"pmod(xxhash64(invoice_no), {num_words}) AS word_no",
        f"{' | '.join(bit_masks)} AS probe",
    )


def build_invoice_bloom_filter(lines: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of invoice numbers as a table of 64-bit words, so it can scale to any size."""
    invoices = lines.select("invoice_no").dropna()
    estimated_count = invoices.agg(approx_count_distinct("invoice_no")).first()[0]
    num_words = math.ceil((estimated_count + 1) * _BLOOM_BITS_PER_INVOICE / 64)
    probes = invoices.selectExpr(*_bloom_probe_sql(num_words))
    return probes.groupBy("word_no").agg(
        expr("bit_or(probe) AS bits"), expr(f"{num_words}L AS words")
    )


def probe_invoice_bloom_filter(
    invoices: DataFrame, bloom_filter: DataFrame
) -> DataFrame:
    """Add a `maybe_landed` Bloom filter membership flag to distinct `invoice_no` rows, with no false negatives."""
    size_row = bloom_filter.select("words").first()
    probes = invoices.selectExpr(
        "*", *_bloom_probe_sql(size_row.words if size_row else 1)
    )
    joined = join_large(probes, bloom_filter, ["word_no"], "left")
    return joined.selectExpr(
        *invoices.columns, "(coalesce(bits, 0) & probe) = probe AS maybe_landed"
    )


def approx_distinct_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save mergeable sketches and use them to estimate monthly and cumulative distinct invoices and customers."""
    sketches = build_monthly_sketches(load(spark, data_dir, "landed_lines"))
    return estimate_distinct_counts(
        save_table(sketches, new_run_folder(spark, "sketches") / "months")
    )


def approx_delivery_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly invoice-to-topic latency, to help decide how long reports wait for late-arriving data."""
    return delivery_delays(load(spark, data_dir, "topic_messages"))


def approx_hot_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that account for at least 0.5% of the invoice topic's keyed messages."""
    return hot_keys(load(spark, data_dir, "topic_messages"))


def approx_landed_invoice_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of landed invoices and check each invoice on the topic against it."""
    bloom_filter = save_table(
        build_invoice_bloom_filter(load(spark, data_dir, "landed_lines")),
        new_run_folder(spark, "filter") / "words",
    )
    lines = decode_valid_lines(
        load(spark, data_dir, "topic_messages"), ["invoice_no"]
    ).dropna()
    return probe_invoice_bloom_filter(
        lines.groupBy("invoice_no").agg(expr("count(*) AS line_count")), bloom_filter
    )

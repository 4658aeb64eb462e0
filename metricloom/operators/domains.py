"""Parsing and reporting for a ranked list of web domains. Domain names are not normalised."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.ratios import integer_divide
from metricloom.functions.text import concat_sorted_lines
from metricloom.operators.groups import (
    null_safe_join,
    create_labels_df,
    filter_max_with_ties,
    top_k,
    union_all,
)
from metricloom.sources.storage import materialize

# The sections of the daily report, with their captions.
SECTIONS = {
    "top_zone": "Largest zones",
    "longest": "Longest names",
    "match": "Sought domain",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split each `line` losslessly on its first comma into `rank` and `domain` strings."""
    comma_position = F.instr("line", ",")
    return lines.select(
        F.substring_index("line", ",", 1).alias("rank"),
        F.when(comma_position > 0, F.substr("line", comma_position + 1)).alias(
            "domain"
        ),
    )


def is_valid_entry() -> Column:
    """Check that `rank` is 1 to 18 digits and `domain` is non-empty with no comma; never null."""
    domain = F.col("domain")
    is_valid = (
        F.col("rank").rlike(r"^[0-9]{1,18}\z") & (domain != "") & ~domain.contains(",")
    )
    return F.coalesce(is_valid, F.lit(False))


def filter_valid_entries(parsed: DataFrame) -> DataFrame:
    return parsed.filter(is_valid_entry()).select(
        F.col("rank").try_cast("long").alias("rank"), "domain"
    )


def validate_lines(parsed: DataFrame) -> DataFrame:
    """Return `rank` and `domain` for valid rows, or nulls and the reconstructed `line` otherwise."""
    has_text = F.coalesce("rank", "domain").isNotNull()
    line = F.concat_ws(",", F.coalesce("rank", F.lit("")), "domain")
    is_valid = F.col("is_entry")
    return parsed.withColumn("is_entry", is_valid_entry()).select(
        F.when(is_valid, F.col("rank").try_cast("long")).alias("rank"),
        F.when(is_valid, F.col("domain")).alias("domain"),
        F.when(~is_valid & has_text, line).alias("line"),
    )


def extract_zone(domain: str) -> Column:
    """Extract the zone (TLD): the text after the last dot, or the whole name if it has no dot."""
    return F.substring_index(domain, ".", -1)


def top_zones(entries: DataFrame, k: int) -> DataFrame:
    """Return the `k` zones with the most distinct `domains`, breaking ties by ascending zone name."""
    zones = entries.groupBy(extract_zone("domain").alias("zone")).agg(
        F.count_distinct("domain").alias("domains")
    )
    return zones.orderBy(F.desc("domains"), "zone").limit(k)


def longest_domains(entries: DataFrame) -> DataFrame:
    """Return the distinct (`domain`, `rank`) pairs with the longest name, including ties."""
    return (
        filter_max_with_ties(entries, F.length("domain"))
        .select("domain", "rank")
        .distinct()
    )


def matching_domains(
    entries: DataFrame, pattern: str, *, literal: bool = False
) -> DataFrame:
    """Return distinct (`domain`, `rank`) pairs whose name matches a regex or `literal` substring."""
    domain = F.col("domain")
    matches = domain.contains(pattern) if literal else domain.rlike(f"(?s){pattern}")
    return entries.filter(matches).select("domain", "rank").distinct()


def report_sections(
    entries: DataFrame, pattern: str, num_zones: int, *, literal: bool
) -> DataFrame:
    """Build the three report sections as (`section`, `item`, `amount`) rows."""
    sections = {
        "top_zone": top_zones(entries, num_zones),
        "longest": longest_domains(entries),
        "match": matching_domains(entries, pattern, literal=literal),
    }
    return union_all(
        df.select(F.lit(section), "*").toDF("section", "item", "amount")
        for section, df in sections.items()
    )


def report_order() -> list[Column]:
    """Return the sort keys within a section: descending zone size or ascending rank, then name."""
    amount = F.col("amount")
    return [
        F.when(F.col("section") == "top_zone", -amount).otherwise(amount),
        F.col("item"),
    ]


def format_report_message(
    sections: DataFrame, run_date: date, lines_per_part: int = 1024
) -> DataFrame:
    """Format the full report as `body` chunks of up to `lines_per_part` lines, sequenced by `part`.

    Lines are sorted globally and then chunked within each partition, so no single task has to
    hold a long message in memory.
    """
    section_index = F.array_position(F.lit(list(SECTIONS)), F.col("section")).cast(
        "int"
    )
    caption = F.element_at(F.lit(list(SECTIONS.values())), section_index)
    item_count = F.count("item")
    suffix = F.when(
        item_count > 0, F.format_string(" (%d in all):", item_count)
    ).otherwise(": none")
    title = F.when(section_index == 1, f"Domain report for {run_date}\n").otherwise("")
    headings = (
        union_all(
            [sections, create_labels_df(sections.sparkSession, "section", SECTIONS)]
        )
        .groupBy("section")
        .agg(F.concat(title, F.lit("\n"), caption, suffix).alias("line"))
    )
    entries = sections.withColumn("line", F.format_string("%s,%d", "item", "amount"))
    numbered_lines = materialize(
        union_all([headings, entries])
        .orderBy(section_index, *report_order())
        .select("line", F.monotonically_increasing_id().alias("number"))
    )
    part = integer_divide(F.col("number"), F.lit(lines_per_part)).alias("part")
    return numbered_lines.groupBy(part).agg(
        concat_sorted_lines(F.col("line"), "number").alias("body")
    )


def best_per_zone(entries: DataFrame, k: int) -> DataFrame:
    """Return the `k` top-ranked domains in each zone, with the zone's domain count."""
    domains = (
        entries.groupBy("domain")
        .agg(F.min("rank").alias("best_rank"))
        .withColumn("zone", extract_zone("domain"))
    )
    top_domains = top_k(domains, ["best_rank", "domain"], k, ["zone"])
    zone_counts = domains.groupBy("zone").agg(
        F.count("best_rank").alias("zone_domains")
    )
    return null_safe_join(top_domains, zone_counts, ["zone"]).select(
        "zone", "place", "domain", "best_rank", "zone_domains"
    )

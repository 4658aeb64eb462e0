"""Daily ranking reports for web domains and video game sales."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom import defaults
from metricloom.operators import domains, games
from metricloom.operators.groups import create_labels_df, merge_on_keys
from metricloom.sources.exports import load_exports, read_domain_lines, stage_exports
from metricloom.sources.files import (
    read_json_records,
    stage_headerless_csv,
    write_csv,
    write_json_records,
)
from metricloom.sources.outbox import ReportOutbox
from metricloom.sources.sinks import (
    get_run_date_path,
    write_and_reload,
    write_table,
    write_concurrently,
)
from metricloom.sources.storage import materialize, resolve_output_folder
from metricloom.sources.tables import SCHEMAS, read_table

DOMAIN_REPORT = "domains"
GAME_REPORT = "game_sales"


def domain_report(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = defaults.RUN_DATE,
    list_path: str | None = None,
    pattern: str = defaults.TARGET_DOMAIN,
    literal: bool = False,
    zones: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Report the largest zones, the longest domain names and the ranks of `pattern` matches.

    Reads `rank,domain` lines from `list_path`. If it is omitted, the lines in `source` are first
    staged as headerless CSV. Writes the parsed `lines`, `rejected` lines, `rejected_count` and one
    CSV per section to the run date's folder under `domain_report`, then posts one outbox message.
    """
    output = resolve_output_folder(spark, output, "domain_report")
    run_path = get_run_date_path(f"{output}/domain_report", run_date)
    if list_path is None:
        fields = domains.parse_lines(read_table(spark, source, "domain_lines"))
        fields = stage_headerless_csv(
            fields, f"{run_path}/list.csv", "rank string, domain string"
        )
    else:
        fields = domains.parse_lines(read_domain_lines(spark, list_path))

    lines = write_and_reload(domains.validate_lines(fields), f"{run_path}/lines")
    valid_df = lines.dropna(subset="rank").drop("line")
    rejected_df = lines.filter(F.col("rank").isNull()).select("line")
    sections = materialize(
        domains.report_sections(valid_df, pattern, zones, literal=literal)
    )

    def export_section(section: str) -> None:
        section_df = sections.filter(F.col("section") == section).orderBy(
            *domains.report_order()
        )
        write_csv(section_df.drop("section"), f"{run_path}/{section}.csv", header=False)

    message, *_ = write_concurrently(
        spark,
        lambda: domains.format_report_message(sections, run_date),
        lambda: write_table(rejected_df, f"{run_path}/rejected"),
        lambda: write_table(
            rejected_df.agg(F.count("*").alias("lines")), f"{run_path}/rejected_count"
        ),
        *(partial(export_section, section) for section in domains.SECTIONS),
    )
    ReportOutbox(spark, output).post(DOMAIN_REPORT, run_date, message)
    return sections


def zone_top_domains(spark: SparkSession, source: str, *, top: int = 10) -> DataFrame:
    """Return the top-ranked domains in each zone, with the zone's domain count.

    A zone is the top-level domain (the text after the last dot). Domains are deduplicated, keeping
    the best rank.
    """
    fields = domains.parse_lines(read_table(spark, source, "domain_lines"))
    return domains.best_per_zone(domains.filter_valid_entries(fields), top)


def game_sales_report(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = defaults.RUN_DATE,
    year: int = defaults.SALES_YEAR,
    exports: str | None = None,
    multiline: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Answer the five sales questions for one release year and post the report to the outbox.

    Reads `game_sales.csv` from the `exports` folder. Headers are case-insensitive; set `multiline`
    if values contain line breaks. If `exports` is omitted, the table in `source` is first staged as
    CSV. Records with unparseable numbers are written to `rejected_records`.
    """
    output = resolve_output_folder(spark, output, "game_sales_report")
    if exports is None:
        exports = stage_exports(spark, source, ["game_sales"], f"{output}/game_exports")
        multiline = True
    tables = load_exports(spark, exports, ["game_sales"], output, multiline=multiline)
    sales = games.filter_complete_sales(tables["game_sales"], year)

    required_questions = create_labels_df(
        spark, "question", [games.EU_OVER_JP]
    ).withColumn("place", F.lit(1))
    answers = merge_on_keys(
        [games.rank_answers(sales), required_questions], ["question", "place"]
    )
    answers = materialize(answers.fillna(0, ["amount"]))
    message = games.report_message(answers, run_date, year)
    ReportOutbox(spark, output).post(f"{GAME_REPORT}_{year}", run_date, message)
    return answers


def game_rankings_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Answer the five sales questions for each release year.

    Returns the best-selling title, the top genres in Europe, the platform with the most hits in
    North America, the top publisher in Japan, and the number of titles with higher sales in Europe
    than in Japan.
    """
    sales = games.filter_complete_sales(read_table(spark, source, "game_sales"))
    return games.pivot_answers(games.rank_answers(sales, ["year"]), ["year"])


def game_year_records(
    spark: SparkSession,
    source: str,
    *,
    year: int = defaults.SALES_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Export one year's complete sales records to `game_records` as JSON and read them back."""
    path = f"{resolve_output_folder(spark, output, 'game_year_records')}/game_records/{year}"
    write_json_records(
        games.filter_complete_sales(read_table(spark, source, "game_sales"), year), path
    )
    return read_json_records(spark, path, SCHEMAS["game_sales"])

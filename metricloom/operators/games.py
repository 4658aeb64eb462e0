"""Aggregations for the five questions in the video game sales report."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.text import fill_no_data
from metricloom.operators.groups import top_k

# A title is a hit on a platform if its North American sales exceed this, in millions of copies.
HIT_SALES_THRESHOLD = 1
NUM_TOP_GENRES = 3

EU_OVER_JP = "titles_eu_over_jp"


def filter_complete_sales(sales: DataFrame, year: int | None = None) -> DataFrame:
    """Drop rows with a null in any column and optionally filter to `year`."""
    complete_sales = sales.dropna()
    return (
        complete_sales if year is None else complete_sales.filter(F.col("year") == year)
    )


def rank_answers(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the top `answer` and `amount` per `question` and `place`; ties sort by `answer`.

    Each row is exploded into an entry per question, so all five share one scan and aggregation.
    European and Japanese sales are compared per row, before aggregation; that question has only
    an `amount`, and its `answer` is null.
    """

    def build_entry(
        question: str,
        answer_col: str | None,
        sales_col: str | None = None,
        title: Column | None = None,
    ) -> Column:
        return F.struct(
            F.lit(question).alias("question"),
            (F.col(answer_col) if answer_col else F.lit(None)).alias("answer"),
            (F.col(sales_col) if sales_col else F.lit(None)).alias("sold"),
            F.lit(title).alias("title"),
        )

    name, question = F.col("name"), F.col("question")
    hit_entry = build_entry("top_hit_platform_na", "platform", title=name)
    entries = F.array(
        build_entry("top_title", "name", "global_sales"),
        build_entry("top_genre_eu", "genre", "eu_sales"),
        F.when(F.col("na_sales") > HIT_SALES_THRESHOLD, hit_entry),
        build_entry("top_publisher_jp", "publisher", "jp_sales"),
        build_entry(
            EU_OVER_JP, None, title=F.when(F.col("eu_sales") > F.col("jp_sales"), name)
        ),
    )
    denominator = F.when(question == "top_publisher_jp", F.count("*")).otherwise(1)
    amount = F.coalesce(F.sum("sold") / denominator, F.count_distinct("title"))
    candidates = (
        sales.select(*by, F.inline(entries))
        .dropna(subset="question")
        .groupBy(*by, "question", "answer")
        .agg(amount.alias("amount"))
    )
    return (
        top_k(
            candidates, [F.desc("amount"), "answer"], NUM_TOP_GENRES, [*by, "question"]
        )
        .filter((F.col("place") == 1) | (question == "top_genre_eu"))
        .select(*by, "question", "place", "answer", F.col("amount").cast("double"))
    )


def pivot_answers(answers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pivot the output of `rank_answers` to one row per group."""

    def pivot_value(question: str, column: str = "answer", place: int = 1) -> Column:
        is_match = (F.col("question") == question) & (F.col("place") == place)
        return F.max(F.when(is_match, F.col(column)))

    return answers.groupBy(*by).agg(
        pivot_value("top_title").alias("top_title"),
        *(
            pivot_value("top_genre_eu", place=place).alias(f"eu_genre_{place}")
            for place in range(1, NUM_TOP_GENRES + 1)
        ),
        pivot_value("top_hit_platform_na").alias("top_hit_platform"),
        pivot_value("top_publisher_jp").alias("top_publisher_jp"),
        F.zeroifnull(pivot_value(EU_OVER_JP, "amount")).cast("long").alias(EU_OVER_JP),
    )


def report_message(answers: DataFrame, run_date: date, year: int) -> DataFrame:
    """Format one year's `rank_answers` output as a single message in the `body` column."""
    genres = F.concat_ws(
        ", ", *(f"eu_genre_{place}" for place in range(1, NUM_TOP_GENRES + 1))
    )
    lines = {
        "Best-selling title": F.col("top_title"),
        "Best-selling genres in Europe": F.when(
            F.col("eu_genre_1").isNotNull(), genres
        ),
        "Platform with most hits in North America": F.col("top_hit_platform"),
        "Publisher with the best mean sales in Japan": F.col("top_publisher_jp"),
        "Titles that sold better in Europe than in Japan": F.col(EU_OVER_JP).cast(
            "string"
        ),
    }
    body = F.concat_ws(
        "\n",
        F.lit(f"Game sales of {year}, reported on {run_date}"),
        *(
            F.concat(F.lit(f"{caption}: "), fill_no_data(answer))
            for caption, answer in lines.items()
        ),
    )
    return pivot_answers(answers).select(body.alias("body"))

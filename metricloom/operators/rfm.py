"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.operators.orders import CUSTOMER_KEY, PURCHASED_AT, has_customer
from metricloom.operators.quantiles import Quantile, compute_exact_quantiles
from metricloom.sources.storage import materialize

MAX_SCORE = 5


def compute_rfm_segments(orders: DataFrame, run_date: date) -> DataFrame:
    """Compute each known customer's RFM measures, scores from 1 to 5, and combined `segment`.

    `orders` must include item totals. The frequency score is the order count, capped at 5. Recency
    and monetary scores are 1, plus 1 for every full 20% of customers who rank strictly worse, so
    ties share a score. This needs only the four quintile boundaries, avoiding a global ranking.
    """
    customers = materialize(
        orders.filter(has_customer())
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.datediff(F.lit(run_date), F.to_date(F.max(PURCHASED_AT))).alias(
                "recency_days"
            ),
            F.count("*").alias("frequency"),
            F.zeroifnull(F.sum("price")).alias("monetary"),
        )
    )
    # Express both measures as integers where lower is better.
    measures = {
        "r_score": F.col("recency_days").cast("long"),
        "m_score": (-100 * F.col("monetary")).cast("long"),
    }

    def compute_score(name: str) -> Column:
        higher_boundaries = F.filter(
            F.col("cuts")[name], lambda boundary: measures[name] < boundary
        )
        return (F.size(higher_boundaries) + 1).alias(name)

    return (
        customers.withColumn(
            "cuts", _compute_quintile_boundaries(customers, measures).scalar()
        )
        .select(
            CUSTOMER_KEY,
            "recency_days",
            "frequency",
            F.col("monetary").cast("double"),
            compute_score("r_score"),
            F.least("frequency", F.lit(MAX_SCORE)).cast("int").alias("f_score"),
            compute_score("m_score"),
        )
        .withColumn(
            "segment", F.format_string("%d%d%d", "r_score", "f_score", "m_score")
        )
    )


def _compute_quintile_boundaries(
    customers: DataFrame, measures: dict[str, Column]
) -> DataFrame:
    """Return one row containing a map from each measure to its four quintile boundaries."""
    probabilities = [Fraction(k, MAX_SCORE) for k in range(1, MAX_SCORE)]
    quintiles = {
        f"cut_{k}": Quantile(p, interpolated=False) for k, p in enumerate(probabilities)
    }
    values = customers.unpivot(
        [], [m.alias(name) for name, m in measures.items()], "name", "value"
    )
    frequencies = values.groupBy("name", "value").agg(F.count("*").alias("frequency"))
    entries = F.collect_list(F.struct("name", F.array(*quintiles)))
    return compute_exact_quantiles(frequencies, quintiles, ["name"]).agg(
        F.map_from_entries(entries)
    )

"""Bayesian posterior sampling for the damped-trend model, as an alternative to point estimates.

The coefficients and noise variance can be marginalised analytically. Each chain therefore runs
independence Metropolis-Hastings over only the smoothing weights and ridge penalty, and samples the
remaining parameters from their conditional distribution. Spark processes each (series, chain) pair
as a separate row and aggregates the draws into credible intervals and convergence diagnostics.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.dates import DateRange
from metricloom.operators.forecasting.fitting import (
    MODEL_SCHEMA,
    estimate,
    histories_of,
)
from metricloom.operators.forecasting.model import DAMPING, SEASON, Fits, WindowModel
from metricloom.operators.forecasting.prediction import (
    INTERVAL,
    components,
    with_events_ahead,
)
from metricloom.operators.groups import explode_literals

NUM_CHAINS = 4
WARMUP_STEPS = 500
NUM_SAMPLES = 250

# Chains are considered converged when the split R-hat is below this threshold.
R_HAT_THRESHOLD = 1.1

# Shape b of the Beta(1, b) priors on level, slope and season weights; ridge is log-uniform.
_PRIOR_SHAPES = (1, 6, 12)
_RIDGE_RANGE = (0.005, 20.0)

# Most series need small weights, so propose from an equal mix of the prior and two narrower Betas.
_PROPOSAL_SHAPES = np.array([_PRIOR_SHAPES, (8, 6, 20), (25, 6, 30)])

# Thinning interval: keep every nth step after warmup.
_THINNING = 4

_PARAMETERS = ("sigma", "level_weight", "slope_weight", "season_weight", "ridge")


def sample_posterior(
    series: DataFrame,
    by: Sequence[str],
    events: Mapping[str, DateRange],
    horizon: int,
    seed: int,
    *,
    damping: float = DAMPING,
    chains: int = NUM_CHAINS,
    warmup: int = WARMUP_STEPS,
    samples: int = NUM_SAMPLES,
) -> DataFrame:
    """Sample the posterior, returning one model row per series, `chain` and `draw`.

    Each row also includes the noise scale `sigma` and `noise`, a simulated path of that model's
    forecast errors over the horizon.
    """

    def generate_proposals(chain: int) -> np.ndarray:
        rng = np.random.default_rng([seed % 2**64, chain])
        num_steps = warmup + _THINNING * samples
        weights = rng.beta(1, rng.choice(_PROPOSAL_SHAPES, num_steps))
        ridge = np.exp(rng.uniform(*np.log(_RIDGE_RANGE), num_steps))
        return np.column_stack([np.full(num_steps, damping), weights, ridge])

    chains_df = series.withColumn(
        "chain", explode_literals(range(1, chains + 1))
    ).withColumn("seed", F.xxhash64(F.lit(seed), "chain", *by))
    sampler = partial(_run_chains, samples=samples, horizon=horizon)
    schema = f"{MODEL_SCHEMA}, draw long, sigma double, noise array<double>"
    return estimate(
        chains_df, events, generate_proposals, sampler, schema, ["chain"]
    ).drop("seed")


def _run_chains(model: WindowModel, rows: pa.RecordBatch, samples: int, horizon: int):
    fits = model.fit(histories_of(rows))
    chains = [
        _run_chain(model, fits, row_idx, seed, samples, horizon)
        for row_idx, seed in enumerate(rows["seed"].to_pylist())
    ]
    columns = {
        name: np.concatenate([chain[name] for chain in chains]) for name in chains[0]
    }
    return np.repeat(np.arange(rows.num_rows), samples), columns


def _run_metropolis_hastings(
    settings: np.ndarray, log_evidence: np.ndarray, rng: np.random.Generator
) -> list[int]:
    """Accept or reject each proposal in `settings`; return the current index after each step."""
    weights = settings[:, 1:4]
    shapes = _PROPOSAL_SHAPES[:, None]
    densities = (shapes * (1 - weights) ** (shapes - 1)).prod(axis=2)
    prior_over_proposal = densities[0] / densities.mean(axis=0)
    log_ratios = (log_evidence + np.log(prior_over_proposal)).tolist()
    trace = [0]
    for proposal, neg_log_u in enumerate(
        rng.exponential(size=len(log_ratios)).tolist()
    ):
        trace.append(
            proposal
            if log_ratios[proposal] + neg_log_u > log_ratios[trace[-1]]
            else trace[-1]
        )
    return trace[1:]


def _run_chain(
    model: WindowModel, fits: Fits, row_idx: int, seed: int, samples: int, horizon: int
) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed % 2**64)
    trace = _run_metropolis_hastings(model.settings, fits.evidence[:, row_idx], rng)
    setting_idx = np.array(trace[-_THINNING * samples :: _THINNING])

    chi_squared = rng.chisquare(max(model.days - 1, 1), samples)
    sigma = np.sqrt(fits.penalised_squares[setting_idx, row_idx] / chi_squared)
    mean = fits.coefficients[setting_idx, row_idx]
    cholesky_factor = np.linalg.cholesky(model.covariance[setting_idx])
    coefficients = mean + sigma[:, None] * np.matvec(
        cholesky_factor, rng.normal(size=mean.shape)
    )
    shocks = sigma * rng.normal(size=(horizon, samples))
    return model.describe(
        setting_idx, coefficients, fits.series_states[setting_idx, row_idx]
    ) | {
        "draw": np.arange(1, samples + 1),
        "sigma": sigma,
        "noise": _propagate_shocks(shocks, model.settings[setting_idx]),
    }


def _propagate_shocks(shocks: np.ndarray, settings: np.ndarray) -> np.ndarray:
    """Return forecast errors per draw: each day's shock plus the effect of earlier shocks."""
    damping, level_weight, slope_weight, season_weight = settings.T[:4]
    level, slope, season = 0, 0, [0] * SEASON
    errors = []
    for day, shock in enumerate(shocks):
        slope = damping * slope
        errors.append(level + slope + season[day % SEASON] + shock)
        level = level + slope + level_weight * shock
        slope = slope + level_weight * slope_weight * shock
        season[day % SEASON] = (
            season[day % SEASON] + (1 - level_weight) * season_weight * shock
        )
    return np.column_stack(errors)


def build_posterior_mean_model(
    draws: DataFrame, by: Sequence[str], events: Collection[str]
) -> DataFrame:
    """Average the draws into one model per `by` group that predicts the posterior mean.

    This is valid because, with fixed damping, predictions are linear in all other parameters.
    """
    sizes = {"season": SEASON, "effects": len(events)}
    means = [F.avg(name).alias(name) for name in ("level", "growth", "slope")] + [
        F.array(*(F.avg(F.col(name)[i]) for i in range(size)))
        .cast("array<double>")
        .alias(name)
        for name, size in sizes.items()
    ]
    return draws.groupBy(*by, "origin", "damping", "events").agg(*means)


def summarise_posterior(
    draws: DataFrame,
    by: Sequence[str],
    events: Iterable[str],
    horizon: int,
    samples: int = NUM_SAMPLES,
) -> DataFrame:
    """Return posterior statistics and convergence diagnostics per series and `quantity`.

    The quantities are the `forecast` for each `forecast_date`, each event's effect, `sigma`, the
    smoothing weights and the `ridge` penalty. `r_hat` and `effective_draws` are computed from split
    chains (Gelman and Rubin, 1992); both are null for a quantity with zero variance.
    """
    keys = [*by, "quantity", "forecast_date"]
    half_chains = _summarise_half_chains(draws, by, events, horizon, samples)
    within_var = F.avg("variance")
    between_var = F.var_samp("mean")
    pooled_var = (1 - 1 / F.avg(F.size("values"))) * within_var + between_var
    n_eff = F.least(
        F.try_divide(F.count("*") * pooled_var, between_var), F.sum(F.size("values"))
    )
    converged = F.coalesce(
        F.col("r_hat") < R_HAT_THRESHOLD, F.isnull("effective_draws")
    )
    return (
        half_chains.groupBy(*keys)
        .agg(
            F.avg("mean").alias("mean"),
            F.sort_array(F.flatten(F.collect_list("values"))).alias("values"),
            F.sqrt(F.try_divide(pooled_var, within_var)).alias("r_hat"),
            F.when(pooled_var > 0, n_eff).alias("effective_draws"),
        )
        .select(
            *keys,
            "mean",
            _get_draw_at_quantile(INTERVAL[0]).alias("lower"),
            _get_draw_at_quantile(0.5).alias("median"),
            _get_draw_at_quantile(INTERVAL[1]).alias("upper"),
            "r_hat",
            "effective_draws",
            converged.alias("converged"),
        )
    )


def _summarise_half_chains(
    draws: DataFrame,
    by: Sequence[str],
    events: Iterable[str],
    horizon: int,
    samples: int,
) -> DataFrame:
    """Return the `values`, `mean` and `variance` for each series, quantity and half-chain.

    Quantities stay in wide format until after aggregation, which leaves far fewer rows to sort.
    """
    quantities = [
        *(
            (
                "forecast",
                day,
                sum(components(F.lit(day)).values(), F.element_at("noise", day)),
            )
            for day in range(1, horizon + 1)
        ),
        *((event, None, F.col("effects")[index]) for index, event in enumerate(events)),
        *((parameter, None, F.col(parameter)) for parameter in _PARAMETERS),
    ]
    value_columns = {
        f"value_{index}": expr for index, (_, _, expr) in enumerate(quantities)
    }
    summaries = [
        F.struct(
            F.lit(quantity).alias("quantity"),
            F.date_add("origin", F.lit(day)).alias("forecast_date"),
            F.avg(column).alias("mean"),
            F.var_samp(column).alias("variance"),
            F.collect_list(column).alias("values"),
        )
        for (quantity, day, _), column in zip(quantities, value_columns, strict=True)
    ]
    return (
        with_events_ahead(draws, horizon)
        .withColumns(value_columns)
        .groupBy(*by, "origin", "chain", F.col("draw") > samples // 2)
        .agg(F.array(*summaries).alias("summaries"))
        .select(*by, F.inline("summaries"))
    )


def _get_draw_at_quantile(quantile: float) -> Column:
    return F.get("values", F.round(quantile * (F.size("values") - 1)).cast("int"))

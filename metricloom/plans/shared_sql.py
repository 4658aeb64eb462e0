"""DuckDB SQL fragments for the `*_sql` modules.

These are deliberately naive reference implementations: densities are integrated numerically and
ranks come from all-pairs comparisons, so they share no algorithm with the Spark code they validate.
"""

VIEWS = "count(*) FILTER (action = 'view')"
LIKES = "count(*) FILTER (action = 'like')"

_INTEGRATION_STEPS = 4000

# The five prime constants of xxHash64.
_XXHASH_PRIMES = (
    11400714785074694791,
    14029467366897019727,
    1609587929392839161,
    9650029242287828579,
    2870177450012600261,
)


def round_half_even_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio of non-negative integers, rounded half to even; null if dividing by 0."""
    numerator = f"({numerator})::HUGEINT"
    denominator = f"nullif(({denominator})::HUGEINT, 0)"
    return f"""({numerator} // {denominator} + CASE sign(2 * ({numerator} % {denominator}) - {denominator})
        WHEN 1 THEN 1 WHEN 0 THEN {numerator} // {denominator} % 2 ELSE 0 END)::BIGINT"""


def t_p_value_sql(t: str, dof: str) -> str:
    scale = f"exp(lgamma(({dof} + 1) / 2) - lgamma({dof} / 2)) / sqrt({dof} * pi())"
    return _two_sided_p_value_sql(
        t, scale, f"pow(1 + pow({{x}}, 2) / {dof}, -({dof} + 1) / 2)", f"{dof} > 6"
    )


def normal_p_value_sql(z: str) -> str:
    return _two_sided_p_value_sql(
        z, "1 / sqrt(2 * pi())", "exp(-pow({x}, 2) / 2)", "true"
    )


def _two_sided_p_value_sql(
    score: str, scale: str, density: str, is_thin_tailed: str
) -> str:
    """Build p-value SQL using Simpson's rule over the tail (with x = score / u) or the centre."""
    weight = f"CASE WHEN i IN (0, {_INTEGRATION_STEPS}) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END"
    u = f"(i / {_INTEGRATION_STEPS})"
    centre_terms = f"[{weight} * {density.format(x=f'{score} * {u}')} FOR i IN range(0, {_INTEGRATION_STEPS} + 1)]"
    tail_integrand = f"{density.format(x=f'{score} / {u}')} / pow({u}, 2)"
    tail_terms = (
        f"[{weight} * {tail_integrand} FOR i IN range(1, {_INTEGRATION_STEPS} + 1)]"
    )
    factor = f"2 * {scale} * abs({score}) / (3 * {_INTEGRATION_STEPS})"
    p_value = f"""CASE WHEN abs({score}) > 3 AND {is_thin_tailed} THEN {factor} * list_sum({tail_terms})
        WHEN {score} IS NOT NULL THEN 1 - {factor} * list_sum({centre_terms}) END"""
    return f"[CASE WHEN p < 1e-12 THEN 0 ELSE p END FOR p IN [{p_value}]][1]"


def xxhash64_sql(value: str) -> str:
    """Build SQL for the unsigned xxHash64 (seed 0) of a bigint's eight little-endian bytes."""
    prime_1, prime_2, prime_3, prime_4, prime_5 = (
        f"{prime}::UHUGEINT" for prime in _XXHASH_PRIMES
    )
    modulus = f"{2**64}::UHUGEINT"

    def rotate_left(bits: int) -> str:
        return f"(h << {bits}::UHUGEINT) | (h >> {64 - bits}::UHUGEINT)"

    steps = (
        f"h * {prime_2}",
        rotate_left(31),
        f"h * {prime_1}",
        f"xor(h, {prime_5} + 8::UHUGEINT)",
        rotate_left(27),
        f"h * {prime_1} + {prime_4}",
        f"xor(h, h >> 33::UHUGEINT) * {prime_2}",
        f"xor(h, h >> 29::UHUGEINT) * {prime_3}",
        "xor(h, h >> 32::UHUGEINT)",
    )
    state = f"[({value}::HUGEINT + {2**64})::UHUGEINT % {modulus}]"
    for step in steps:
        state = f"[({step}) % {modulus} FOR h IN {state}]"
    return f"{state}[1]"


def build_welch_test_sql(units_table: str, group_keys: str = "") -> str:
    """Build Welch's t-test SQL for (`side`, `ctr`) rows. Any `group_keys` need a trailing comma."""
    return f"""
    SELECT *, {t_p_value_sql("t", "df")} AS p_value, p_value < 0.05 AS significant FROM (
        SELECT *, (mean_1 - mean_2) / sqrt(error) AS t,
            pow(error, 2) / (pow(e_1, 2) / (n_1 - 1) + pow(e_2, 2) / (n_2 - 1)) AS df
        FROM (
            SELECT {group_keys} count(ctr) FILTER (side = 1) AS n_1, count(ctr) FILTER (side = 2) AS n_2,
                avg(ctr) FILTER (side = 1) AS mean_1, avg(ctr) FILTER (side = 2) AS mean_2,
                var_samp(ctr) FILTER (side = 1) / n_1 AS e_1,
                var_samp(ctr) FILTER (side = 2) / n_2 AS e_2,
                CASE WHEN e_1 + e_2 > 1e-25 THEN e_1 + e_2 END AS error
            FROM {units_table} GROUP BY {group_keys} ()))"""


def build_two_sample_summary_sql(samples: str) -> str:
    """Build SQL for sample sizes, medians, means, Student's t and Levene's t per `label`.

    `samples` holds (`label`, `side`, `x`) rows.
    """

    def pooled_t_sql(column: str) -> str:
        variance = f"""((n_1 - 1) * var_samp({column}) FILTER (side = 1)
            + (n_2 - 1) * var_samp({column}) FILTER (side = 2)) / pooled_df"""
        return f"""CASE WHEN {variance} >= 1e-20 THEN
            (avg({column}) FILTER (side = 1) - avg({column}) FILTER (side = 2))
            / sqrt({variance} * (1 / n_1 + 1 / n_2)) END"""

    return f"""
    SELECT label, count(x) FILTER (side = 1) AS n_1, count(x) FILTER (side = 2) AS n_2,
        median(x) FILTER (side = 1) AS median_1, median(x) FILTER (side = 2) AS median_2,
        avg(x) FILTER (side = 1) AS mean_1, avg(x) FILTER (side = 2) AS mean_2,
        greatest(n_1 + n_2 - 2, 1) AS pooled_df,
        {pooled_t_sql("x")} AS student_t, {pooled_t_sql("deviation")} AS levene_t
    FROM (SELECT *, abs(x - median(x) OVER (PARTITION BY label, side)) AS deviation FROM {samples})
    GROUP BY label"""


def build_rank_summary_sql(samples: str) -> str:
    """Build SQL for pairwise wins and ties and the Mann-Whitney U test per `label`.

    `samples` holds (`label`, `side`, `x`) rows.
    """

    def count_pairs_sql(operator: str) -> str:
        return f"""(SELECT count(*) FROM {samples} a JOIN {samples} b ON a.label = b.label
            WHERE a.label = s.label AND a.side = 1 AND b.side = 2 AND a.x {operator} b.x)"""

    return f"""
    SELECT *, CASE WHEN z IS NOT NULL THEN wins + ties / 2 END AS u,
        {normal_p_value_sql("z")} AS p_value
    FROM (
        SELECT *, CASE WHEN least(n_1, n_2) >= 2 AND different > 1 THEN
            greatest(abs(wins + ties / 2 - n_1 * n_2 / 2) - 0.5, 0)
            / sqrt(n_1 * n_2 / 12 * (n + 1 - tied / (n * (n - 1)))) END AS z
        FROM (
            SELECT label, count(x) FILTER (side = 1) AS n_1, count(x) FILTER (side = 2) AS n_2,
                count(x) AS n, count(DISTINCT x) AS different,
                {count_pairs_sql(">")} AS wins, {count_pairs_sql("=")} AS ties,
                sum(copies * copies - 1) FILTER (x IS NOT NULL) AS tied
            FROM (SELECT *, count(*) OVER (PARTITION BY label, x) AS copies FROM {samples}) s
            GROUP BY label))"""


def build_ctr_histogram_sql(units_query: str, group_col: str) -> str:
    """Build SQL for per-group CTR histograms over 50 shared bins, comparing fractions exactly."""
    return f"""
    SELECT {group_col},
        least(49, coalesce(50 * (likes::HUGEINT * low.views - low.likes * views) * high.views
            // nullif((high.likes::HUGEINT * low.views - low.likes * high.views) * views, 0), 0)
        )::INT AS bin,
        min(low.ctr) + bin * min(high.ctr - low.ctr) / 50 AS bin_low,
        min(low.ctr) + (bin + 1) * min(high.ctr - low.ctr) / 50 AS bin_high, count(*) AS users
    FROM (
        SELECT *, min(struct_pack(ctr, likes, views)) OVER () AS low,
            max(struct_pack(ctr, likes, views)) OVER () AS high
        FROM ({units_query}) WHERE views > 0)
    GROUP BY 1, 2"""

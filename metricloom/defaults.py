"""Default product calendar and experiment settings for jobs.

Jobs never read the system clock. The scheduler passes the run date, so past runs are reproducible.
"""

from datetime import date, datetime
from types import MappingProxyType

from metricloom.functions.dates import ONE_DAY, DateRange

LAUNCH_DATE = date(2025, 3, 1)
RUN_DATE = date(2025, 5, 22)
NOW = datetime(2025, 5, 22, 19, 5)

# Tables derived from the logs are initially built from rows loaded before this date.
DAILY_LOAD_START_DATE = date(2025, 5, 20)

# Forecasts train on all complete days; holdout tests train only on days before May.
HISTORY_PERIOD = DateRange(LAUNCH_DATE, RUN_DATE - ONE_DAY)
HOLDOUT_START_DATE = date(2025, 5, 1)

# Salted hash split, and the A/A test period and groups used to validate it.
SPLIT_SALT = "exp_mess_1"
SPLIT_GROUPS = 4
AA_PERIOD = DateRange(date(2025, 3, 21), date(2025, 3, 27))
AA_GROUPS = (2, 3)

# Feed ranking experiment period and (control, treatment) arms.
EXPERIMENT_PERIOD = DateRange(date(2025, 3, 28), date(2025, 4, 3))
EXPERIMENT_ARMS = (1, 2)

# One-off events that affected feed traffic: an ad campaign, a flashmob and an outage.
EVENTS = MappingProxyType(
    {
        "adv": DateRange(date(2025, 4, 10), date(2025, 4, 10)),
        "flashmob": DateRange(date(2025, 4, 11), date(2025, 4, 17)),
        "fall": DateRange(date(2025, 4, 19), date(2025, 4, 19)),
    }
)

# Impact estimates for marketplace hypotheses use orders placed on or after this date.
ORDERS_START_DATE = date(2017, 6, 1)

# The day after the latest date in the marketplace exports.
SHOP_RUN_DATE = date(2018, 11, 1)

# Filters for the two ranking reports.
TARGET_DOMAIN = "lumora.test"
SALES_YEAR = 2008

ALPHA = 0.05
SEED = 42
